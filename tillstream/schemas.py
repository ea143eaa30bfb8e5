"""Schemas for JSON invoices, survey CSV uploads and stored tables."""

from collections.abc import Sequence

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
LONG = LongType()
STRING = StringType()
TIMESTAMP = TimestampType()


def struct_schema(**fields: DataType) -> StructType:
    """Build a ``StructType`` of nullable fields, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in fields.items()]
    )


def extend(schema: StructType, **fields: DataType) -> StructType:
    """Return a copy of ``schema`` with new fields appended and existing ones retyped in position."""
    return struct_schema(**{field.name: field.dataType for field in schema} | fields)


def project_schema(schema: StructType, field_names: Sequence[str]) -> StructType:
    """Prune ``schema`` to the given fields, which lets the JSON parser skip the rest."""
    return StructType([schema[name] for name in field_names])


# JSON invoice payload sent by the tills. Field names are case-sensitive.
ADDRESS_SCHEMA = struct_schema(
    AddressLine=STRING, City=STRING, State=STRING, PinCode=STRING, ContactNumber=STRING
)
LINE_ITEM_SCHEMA = struct_schema(
    ItemCode=STRING,
    ItemDescription=STRING,
    ItemPrice=DOUBLE,
    ItemQty=INT,
    TotalValue=DOUBLE,
)
INVOICE_SCHEMA = struct_schema(
    InvoiceNumber=STRING,
    CreatedTime=LONG,
    StoreID=STRING,
    PosID=STRING,
    CashierID=STRING,
    CustomerType=STRING,
    CustomerCardNo=STRING,
    TotalAmount=DOUBLE,
    NumberOfItems=INT,
    PaymentMethod=STRING,
    CGST=DOUBLE,
    SGST=DOUBLE,
    CESS=DOUBLE,
    DeliveryType=STRING,
    DeliveryAddress=ADDRESS_SCHEMA,
    InvoiceLineItems=ArrayType(LINE_ITEM_SCHEMA),
)

# Empty structs allow line items to be counted without parsing their fields.
INVOICE_HEADER_SCHEMA = extend(
    INVOICE_SCHEMA, InvoiceLineItems=ArrayType(struct_schema())
)

# Back-office storage schema: same field order and types as the JSON invoice, different names.
STORED_ADDRESS_SCHEMA = struct_schema(
    address_line=STRING,
    city=STRING,
    state_name=STRING,
    pin_code=STRING,
    contact_number=STRING,
)
STORED_LINE_ITEM_SCHEMA = struct_schema(
    item_code=STRING,
    item_description=STRING,
    item_price=DOUBLE,
    item_qty=INT,
    total_value=DOUBLE,
)
STORED_INVOICE_SCHEMA = struct_schema(
    invoice_number=STRING,
    created_time=LONG,
    store_id=STRING,
    pos_id=STRING,
    cashier_id=STRING,
    customer_type=STRING,
    customer_card_no=STRING,
    total_amount=DOUBLE,
    number_of_items=INT,
    payment_method=STRING,
    cgst=DOUBLE,
    sgst=DOUBLE,
    cess=DOUBLE,
    delivery_type=STRING,
    delivery_address=STORED_ADDRESS_SCHEMA,
    invoice_line_items=ArrayType(STORED_LINE_ITEM_SCHEMA),
)

# Workplace health survey questions, in the order they are asked.
QUESTIONS = (
    "self_employed",
    "family_history",
    "treatment",
    "work_interfere",
    "no_employees",
    "remote_work",
    "tech_company",
    "benefits",
    "care_options",
    "wellness_program",
    "seek_help",
    "anonymity",
    "leave_ease",
    "mental_health_consequence",
    "phys_health_consequence",
    "coworkers",
    "supervisor",
    "mental_health_interview",
    "phys_health_interview",
    "mental_vs_physical",
    "obs_consequence",
)

# Header columns of a survey CSV upload.
UPLOAD_COLUMNS = (
    "Timestamp",
    "Age",
    "Gender",
    "Country",
    "state",
    *("leave" if question == "leave_ease" else question for question in QUESTIONS),
    "comments",
)
RAW_UPLOAD_SCHEMA = struct_schema(**dict.fromkeys(UPLOAD_COLUMNS, STRING))

INVOICE_ARRIVAL_SCHEMA = StructType(
    [*struct_schema(arrival_id=LONG, landed_at=TIMESTAMP), *STORED_INVOICE_SCHEMA]
)

TOPIC_RECORD_SCHEMA = struct_schema(
    msg_key=BINARY,
    msg_value=BINARY,
    topic=STRING,
    partition_id=LONG,
    msg_offset=LONG,
    msg_time=TIMESTAMP,
    time_type=INT,
)

TABLE_SCHEMAS = {
    "invoices": INVOICE_ARRIVAL_SCHEMA,
    "outlet_invoices": INVOICE_ARRIVAL_SCHEMA,
    "invoice_file_lines": struct_schema(
        file_name=STRING, line_no=LONG, landed_at=TIMESTAMP, line_text=STRING
    ),
    "invoice_documents": struct_schema(file_name=STRING, file_text=STRING),
    "item_catalog": struct_schema(
        item_code=STRING, item_description=STRING, category=STRING, list_price=DOUBLE
    ),
    "topic_records": TOPIC_RECORD_SCHEMA,
    "offset_commits": struct_schema(
        commit_id=LONG,
        group_name=STRING,
        topic=STRING,
        partition_id=LONG,
        next_offset=LONG,
        committed_at=TIMESTAMP,
    ),
    "producer_lines": struct_schema(line_id=LONG, topic=STRING, line_text=STRING),
    "text_lines": struct_schema(
        line_id=LONG, channel_name=STRING, written_at=TIMESTAMP, line_text=STRING
    ),
    "forum_lines": struct_schema(line_id=LONG, line_text=STRING),
    "pair_lines": struct_schema(line_text=STRING),
    "survey_csv_lines": struct_schema(file_name=STRING, line_no=LONG, line_text=STRING),
    "survey_responses": struct_schema(
        response_id=LONG,
        submitted_at=TIMESTAMP,
        age=INT,
        gender=STRING,
        country=STRING,
        state_code=STRING,
        **dict.fromkeys(QUESTIONS, STRING),
        comment_text=STRING,
    ),
}
