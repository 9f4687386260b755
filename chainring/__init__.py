"""chainring: business analytics for a bicycle maker's operational data on Spark.

The library turns raw exports of sales, production, purchasing and HR tables into
25 analytical views, ready-made analyses, fuzzy entity resolution, chart data,
result export, and batch and streaming jobs over the analytics chat service's
session log. Every job is a lazy DataFrame plan; nothing is collected to the
driver.
"""

from chainring.session import build_session, checkpoint_dir
from chainring.sources.tables import SOURCE_TABLES, Tables

__all__ = ["SOURCE_TABLES", "Tables", "build_session", "checkpoint_dir"]
