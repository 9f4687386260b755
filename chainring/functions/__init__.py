"""Column helpers shared by the views and analyses."""
