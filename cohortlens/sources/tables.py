"""Input table definitions. Explicit schemas avoid scanning Parquet footers for schema inference on every read."""

from pyspark.sql import DataFrame, SparkSession

CENSUS_COLUMN_TYPES = {
    "age": "bigint",
    "workclass": "string",
    "fnlwgt": "bigint",
    "education": "string",
    "marital_status": "string",
    "occupation": "string",
    "relationship": "string",
    "race": "string",
    "sex": "string",
    "capital_gain": "bigint",
    "hours_per_week": "bigint",
    "native_country": "string",
    "income": "string",
}
CENSUS_COLUMNS = list(CENSUS_COLUMN_TYPES)
CENSUS_NUMERIC_COLUMNS = [
    name for name, data_type in CENSUS_COLUMN_TYPES.items() if data_type == "bigint"
]
CENSUS_CATEGORICAL_COLUMNS = [
    name for name, data_type in CENSUS_COLUMN_TYPES.items() if data_type == "string"
]
CENSUS_RECORD_SCHEMA = ", ".join(
    f"{name} {data_type}" for name, data_type in CENSUS_COLUMN_TYPES.items()
)

# Segmentation uses only the numeric features; categorical columns are used to profile the resulting segments.
SHOPPER_FEATURES = [
    "age",
    "income",
    "spending_score",
    "membership_years",
    "purchase_frequency",
    "last_purchase_amount",
]
SHOPPER_CATEGORICAL_COLUMNS = ["gender", "preferred_category"]
SHOPPER_RECORD_SCHEMA = ", ".join(
    [
        *(f"{name} double" for name in SHOPPER_FEATURES),
        *(f"{name} string" for name in SHOPPER_CATEGORICAL_COLUMNS),
    ]
)
# Card numbers and postal codes are strings to preserve leading zeros.
SHOPPER_FILE_SCHEMA = f"shopper_id bigint, {SHOPPER_RECORD_SCHEMA}, note string, `mes_de_afiliación` string, card_no string, postal_code string"
# The sales export starts with the exporter's row index and has three columns named 'ventas'.
SALES_FILE_SCHEMA = """unnamed_0 bigint, tienda string, mes string, ventas double, unidades double, categoria string,
    ventas_1 double, ventas_2 bigint, folio string, `en_línea` boolean, revisado boolean, entregado boolean,
    nota string"""
SALES_COLUMN_RENAMES = {
    "unnamed_0": "row_index",
    "ventas_1": "ventas_with_tax",
    "ventas_2": "n_receipts",
}
LABEL_SCHEMES = ["crm_segment", "agency_segment", "branch_segment"]

SCHEMAS = {
    "census_people": f"row_id bigint, district_id bigint, interviewed_at timestamp_ntz, {CENSUS_RECORD_SCHEMA}",
    "census_csv_lines": "line_id bigint, file_name string, line_no bigint, raw_line string",
    "shoppers": f"shopper_id bigint, {SHOPPER_RECORD_SCHEMA}",
    "shopper_csv_files": "file_id bigint, content string",
    "sales_csv_files": "file_id bigint, content string",
    "shopper_labels": "shopper_id bigint, crm_segment int, agency_segment int, branch_segment int",
    "shopper_updates": f"update_id bigint, shopper_id bigint, updated_at timestamp_ntz, {SHOPPER_RECORD_SCHEMA}",
    "store_sales": "row_id bigint, tienda string, mes string, ventas double, unidades double, categoria string",
    "students": (
        "student_id bigint, student struct<nombre: string, edad: bigint, programa: string>, "
        "apellido string, card_no string"
    ),
    "gradebooks": "entry_id bigint, course_id bigint, student_id bigint, attended boolean, scores array<double>",
    "essays": "essay_id bigint, student_id bigint, body string",
    "code_books": "book_id bigint, codes map<string, string>",
    "code_changes": (
        "change_id bigint, book_id bigint, user_name string, op string, code string, changed_at timestamp_ntz"
    ),
}


def table_path(data_dir: str, name: str) -> str:
    """Return the path of table `name` under `data_dir`, which may be a single Parquet file or a directory."""
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Load table `name` from `data_dir` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))
