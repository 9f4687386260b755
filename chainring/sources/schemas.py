"""Declared schemas of the twelve source tables, as Spark DDL.

Nested columns are structs and arrays; database times are wall-clock
TIMESTAMP_NTZ, log times UTC TIMESTAMP; money is DECIMAL(19,4).
"""

from __future__ import annotations

from pyspark.sql.types import StructType

TABLE_DDL = {
    "sales_territory": (
        "territory_id bigint, "
        "name string, "
        "country_region_code string, "
        "group_name string, "
        "sales_ytd decimal(19,4), "
        "sales_last_year decimal(19,4), "
        "cost_ytd decimal(19,4), "
        "cost_last_year decimal(19,4), "
        "modified_date timestamp_ntz"
    ),
    "sales_customer": (
        "customer_id bigint, "
        "person_id bigint, "
        "store_id bigint, "
        "territory_id bigint, "
        "account_number string, "
        "person_type string, "
        "title string, "
        "first_name string, "
        "middle_name string, "
        "last_name string, "
        "suffix string, "
        "store_name string, "
        "email_address string, "
        "modified_date timestamp_ntz"
    ),
    "sales_order_header": (
        "sales_order_id bigint, "
        "revision_number int, "
        "order_date timestamp_ntz, "
        "due_date timestamp_ntz, "
        "ship_date timestamp_ntz, "
        "status int, "
        "online_order_flag int, "
        "sales_order_number string, "
        "purchase_order_number string, "
        "account_number string, "
        "customer_id bigint, "
        "salesperson_id bigint, "
        "territory_id bigint, "
        "subtotal decimal(19,4), "
        "tax_amt decimal(19,4), "
        "freight decimal(19,4), "
        "total_due decimal(19,4), "
        "comment string, "
        "sales_reasons array<string>, "
        "modified_date timestamp_ntz"
    ),
    "sales_order_detail": (
        "sales_order_detail_id bigint, "
        "sales_order_id bigint, "
        "carrier_tracking_number string, "
        "order_qty int, "
        "product_id bigint, "
        "special_offer_id int, "
        "unit_price decimal(19,4), "
        "unit_price_discount decimal(19,4), "
        "line_total decimal(19,4), "
        "modified_date timestamp_ntz"
    ),
    "product_master": (
        "product_id bigint, "
        "name string, "
        "product_number string, "
        "make_flag int, "
        "finished_goods_flag int, "
        "color string, "
        "size string, "
        "weight double, "
        "standard_cost decimal(19,4), "
        "list_price decimal(19,4), "
        "days_to_manufacture int, "
        "subcategory_id bigint, "
        "subcategory_name string, "
        "category_id bigint, "
        "category_name string, "
        "model_id bigint, "
        "model_name string, "
        "sell_start_date timestamp_ntz, "
        "sell_end_date timestamp_ntz, "
        "discontinued_date timestamp_ntz, "
        "cost_history array<struct<start_date:timestamp_ntz,end_date:timestamp_ntz,standard_cost:decimal(19,4)>>, "
        "inventory array<struct<location_id:bigint,location_name:string,shelf:string,bin:int,quantity:int>>, "
        "reviews array<struct<review_id:bigint,reviewer_name:string,review_date:timestamp_ntz,email_address:string,rating:int,comments:string>>, "
        "modified_date timestamp_ntz"
    ),
    "bill_of_materials": (
        "bom_id bigint, "
        "product_assembly_id bigint, "
        "component_id bigint, "
        "start_date timestamp_ntz, "
        "end_date timestamp_ntz, "
        "unit_measure_code string, "
        "bom_level int, "
        "per_assembly_qty double, "
        "modified_date timestamp_ntz"
    ),
    "employee_master": (
        "employee_id bigint, "
        "national_id_number string, "
        "login_id string, "
        "first_name string, "
        "middle_name string, "
        "last_name string, "
        "job_title string, "
        "birth_date timestamp_ntz, "
        "marital_status string, "
        "gender string, "
        "hire_date timestamp_ntz, "
        "salaried_flag int, "
        "vacation_hours int, "
        "sick_leave_hours int, "
        "current_flag int, "
        "territory_id bigint, "
        "sales_quota decimal(19,4), "
        "bonus decimal(19,4), "
        "commission_pct decimal(19,4), "
        "sales_ytd decimal(19,4), "
        "sales_last_year decimal(19,4), "
        "department_history array<struct<department_id:bigint,department_name:string,group_name:string,shift_id:bigint,shift_name:string,start_date:timestamp_ntz,end_date:timestamp_ntz>>, "
        "pay_history array<struct<rate_change_date:timestamp_ntz,rate:decimal(19,4),pay_frequency:int>>, "
        "modified_date timestamp_ntz"
    ),
    "work_order": (
        "work_order_id bigint, "
        "product_id bigint, "
        "order_qty int, "
        "stocked_qty int, "
        "scrapped_qty int, "
        "start_date timestamp_ntz, "
        "end_date timestamp_ntz, "
        "due_date timestamp_ntz, "
        "scrap_reason_id bigint, "
        "scrap_reason string, "
        "modified_date timestamp_ntz"
    ),
    "transaction_history": (
        "transaction_id bigint, "
        "product_id bigint, "
        "reference_order_id bigint, "
        "reference_order_line_id bigint, "
        "transaction_date timestamp_ntz, "
        "transaction_type string, "
        "quantity int, "
        "actual_cost decimal(19,4), "
        "modified_date timestamp_ntz"
    ),
    "purchase_order_line": (
        "purchase_order_detail_id bigint, "
        "purchase_order_id bigint, "
        "revision_number int, "
        "status int, "
        "employee_id bigint, "
        "vendor_id bigint, "
        "vendor_name string, "
        "vendor_account_number string, "
        "credit_rating int, "
        "preferred_vendor_status int, "
        "active_flag int, "
        "ship_method string, "
        "order_date timestamp_ntz, "
        "ship_date timestamp_ntz, "
        "due_date timestamp_ntz, "
        "subtotal decimal(19,4), "
        "tax_amt decimal(19,4), "
        "freight decimal(19,4), "
        "total_due decimal(19,4), "
        "order_qty int, "
        "product_id bigint, "
        "unit_price decimal(19,4), "
        "line_total decimal(19,4), "
        "received_qty int, "
        "rejected_qty int, "
        "stocked_qty int, "
        "modified_date timestamp_ntz"
    ),
    "session_log": (
        "doc_id string, "
        "event_id string, "
        "document_type string, "
        "session_id string, "
        "user_id string, "
        "app_name string, "
        "author string, "
        "ts_epoch double, "
        "partial boolean, "
        "content struct<role:string,parts:array<struct<text:string,function_call:struct<id:string,name:string,args_json:string>,function_response:struct<id:string,name:string,response_json:string>>>>, "
        "actions struct<state_delta:array<struct<key:string,value:string>>,transfer_to_agent:string>, "
        "turn struct<turn_id:string,created_at:string,execution_time:double,user_message:string,agent_response:string,agent_used:string,csv_file_url:string,csv_file_metadata:struct<filename:string,format:string,record_count:bigint,file_size_bytes:bigint>,visualization_url:string,visualization_metadata:struct<chart_type:string,data_points:bigint,has_title:boolean,traces_count:int>>, "
        "ingested_at timestamp"
    ),
    "session_changes": (
        "change_seq bigint, "
        "op string, "
        "session_id string, "
        "user_id string, "
        "app_name string, "
        "title string, "
        "status string, "
        "is_shared boolean, "
        "state array<struct<key:string,value:string>>, "
        "changed_at timestamp, "
        "deleted_at timestamp"
    ),
}


def table_schema(name: str) -> StructType:
    return StructType.fromDDL(TABLE_DDL[name])

