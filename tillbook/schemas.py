"""Schemas of the input tables and the export file.

Timestamps are the tills' wall-clock times, without a time zone. Ticket, cashier and article IDs
are only unique within a till, so each forms a composite key with ``device_id``.
"""

from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

STRING = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
TIMESTAMP_NTZ = TimestampNTZType()
QUANTITY = DecimalType(12, 3)
QUANTITY_TOTAL = DecimalType(22, 3)
AMOUNT = DecimalType(18, 4)
AMOUNT_TOTAL = DecimalType(28, 4)
MONEY = DecimalType(20, 2)
MONEY_TOTAL = DecimalType(30, 2)
RATE = DecimalType(7, 4)

TICKET_KEY = ["device_id", "ticket_id"]
ARTICLE_KEY = ["device_id", "article_id"]
CASHIER_KEY = ["device_id", "user_id"]
EXPORT_DAY_KEY = ["device_id", "export_date"]
SALE_DAY_KEY = ["device_id", "sale_date"]


def record(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


TICKETS_SCHEMA = record(
    device_id=STRING,
    id=LONG,
    date_creation=TIMESTAMP_NTZ,
    date_update=TIMESTAMP_NTZ,
    user_id=LONG,
    is_annule=INT,
)
LINES_SCHEMA = record(
    device_id=STRING,
    mvm_caisse_id=LONG,
    idx_element=INT,
    article_id=LONG,
    libelle=STRING,
    quantite=QUANTITY,
    mtt_total=AMOUNT,
    is_annule=INT,
)
USERS_SCHEMA = record(device_id=STRING, id=LONG, login=STRING)
DEVICES_SCHEMA = record(
    device_id=STRING,
    tva=STRING,
    date_col=STRING,
    schedule_time=STRING,
    api_url=STRING,
    api_key=STRING,
    heartbeat=STRING,
)
TICKET_UPDATES_SCHEMA = StructType([StructField("update_id", LONG), *TICKETS_SCHEMA])
REQUESTS_SCHEMA = record(
    request_id=LONG, device_id=STRING, ts=TIMESTAMP_NTZ, payload=BinaryType()
)
RUNS_SCHEMA = record(
    run_id=LONG,
    device_id=STRING,
    ts=TIMESTAMP_NTZ,
    kind=STRING,
    export_date=DATE,
    n_rows=LONG,
    http_status=INT,
    error=STRING,
)
STATUS_SCHEMA = record(
    message_id=LONG, device_id=STRING, ts=TIMESTAMP_NTZ, payload=STRING
)
UPLOADS_SCHEMA = record(
    upload_id=LONG, device_id=STRING, received_at=TIMESTAMP_NTZ, csv_text=STRING
)

INPUT_SCHEMAS = {
    "tickets": TICKETS_SCHEMA,
    "lines": LINES_SCHEMA,
    "users": USERS_SCHEMA,
    "devices": DEVICES_SCHEMA,
    "ticket_updates": TICKET_UPDATES_SCHEMA,
    "requests": REQUESTS_SCHEMA,
    "runs": RUNS_SCHEMA,
    "status": STATUS_SCHEMA,
    "uploads": UPLOADS_SCHEMA,
    "received_files": UPLOADS_SCHEMA,
}
SALES_TABLES = ("tickets", "lines", "users")

# The columns of an export file, named and ordered as the receiver expects them.
EXPORT_SCHEMA = record(
    ART_ID=LONG,
    VTE_DATE_HEURE=TIMESTAMP_NTZ,
    VTE_HEURE=STRING,
    ART_LIBELLE=STRING,
    VTE_QUANTITE=QUANTITY,
    VTE_PRIX_DE_VENTE=MONEY,
    TOTAL_TTC=MONEY,
    TOTAL_HT=MONEY,
    TOTAL_TVA=MONEY,
    VTE_ORDRE=LONG,
    USR_NOM=STRING,
)
EXPORT_COLUMNS = EXPORT_SCHEMA.fieldNames()
