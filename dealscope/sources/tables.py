"""Declared schemas and typed scans of the pipeline tables.

Each table is read with a declared schema rather than an inferred one, so a
batch with an all-null column keeps its type and a misnamed file fails early.
Scans stay lazy: callers select the columns they need and Catalyst prunes the
Parquet read to those columns and pushes filters into it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REVIEW_SCHEMA = T.StructType([
    T.StructField("row_id", T.LongType()),
    T.StructField("deal_id", T.LongType()),
    T.StructField("cadence_id", T.LongType()),
    T.StructField("cadence_ts", T.TimestampNTZType()),
    T.StructField("forecast_ts", T.TimestampNTZType()),
    T.StructField("outcome_ts", T.TimestampNTZType()),
    T.StructField("outcome", T.StringType()),
    T.StructField("review_quarter", T.IntegerType()),
    T.StructField("focus", T.StringType()),
    T.StructField("seller_probability", T.DoubleType()),
    T.StructField("amount", T.DoubleType()),
    T.StructField("category", T.StringType()),
    T.StructField("deal_type", T.StringType()),
    T.StructField("area", T.StringType()),
    T.StructField("business_unit", T.StringType()),
    T.StructField("sales_unit", T.StringType()),
    T.StructField("risk", T.StringType()),
    T.StructField("map_code", T.StringType()),
    T.StructField("objectives", T.StringType()),
    T.StructField("client_name", T.StringType()),
    T.StructField("client_tax_id", T.StringType()),
    T.StructField("manager", T.StringType()),
    T.StructField("manager_id", T.LongType()),
    T.StructField("contact", T.StringType()),
    T.StructField("final_amount", T.DoubleType()),
    T.StructField("base_deal_id", T.LongType()),
    T.StructField("proposal_due_ts", T.TimestampNTZType()),
    T.StructField("last_note", T.StringType()),
])

# Source field names of the raw export, in file order; every field is text.
EXPORT_TEXT_FIELDS = [
    "id_on", "id_cadencia", "data_cadencia", "data_previsao", "data_resultado",
    "data_limite_proposta", "resultado", "trimestre", "foco", "probabilidade_on",
    "total_venda_original", "total_venda_final", "categoria_on", "tipo_on",
    "area_unidade_negocio", "unidade_negocio", "unidade_venda", "risco_oportunidade",
    "codigo_mapeamento", "objetivos_cliente", "cliente", "cnpj_cpf", "gerente_negocio",
    "id_gerente", "id_on_base", "ultimo_historico",
]

EXPORT_SCHEMA = T.StructType(
    [T.StructField("line_id", T.LongType()), T.StructField("file_name", T.StringType())]
    + [T.StructField(name, T.StringType()) for name in EXPORT_TEXT_FIELDS]
)

REQUEST_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("sent_ts", T.TimestampNTZType()),
    T.StructField("body", T.StringType()),
])

REPLY_SCHEMA = T.StructType([
    T.StructField("request_id", T.StringType()),
    T.StructField("received_ts", T.TimestampNTZType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("body", T.StringType()),
])

MANIFEST_SCHEMA = T.StructType([
    T.StructField("model", T.StringType()),
    T.StructField("position", T.IntegerType()),
    T.StructField("name", T.StringType()),
])

SCHEMAS = {
    "deal_reviews": REVIEW_SCHEMA,
    "review_exports": EXPORT_SCHEMA,
    "score_requests": REQUEST_SCHEMA,
    "score_replies": REPLY_SCHEMA,
    "feature_manifest": MANIFEST_SCHEMA,
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Scan one pipeline table from ``data_dir`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def reviews(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "deal_reviews")


def exports(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "review_exports")


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_requests")


def replies(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "score_replies")


def manifests(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "feature_manifest")


# Delimited text as spreadsheets write it: fields with a comma, quote or line break stand in
# quotes, quotes inside them are doubled, and a backslash is a character like any other.  The
# header must name the schema's columns in their order, so that no value lands in another column.
DELIMITED = {"header": "true", "multiLine": "true", "quote": '"', "escape": '"', "enforceSchema": "false",
             "lineSep": "\n"}


def scan(spark: SparkSession, paths: str | list[str], fmt: str = "parquet",
         schema=REVIEW_SCHEMA, malformed: str | None = None, **options: str) -> DataFrame:
    """Typed scan of review files in Parquet, CSV or JSON with a declared schema; NaN becomes null.

    CSV files are read with a header row, quoted fields may span lines, and records end with
    a line feed unless the option ``lineSep`` says otherwise; timestamps in CSV and JSON use
    ``yyyy-MM-dd HH:mm:ss``.  Values that do not fit the schema become null
    rather than failing the job; with ``malformed``, a column of that name keeps the
    whole text of each CSV or JSON record that has such a value.
    """
    text = fmt in ("csv", "json")
    if malformed and text:
        schema = T.StructType([*schema.fields, T.StructField(malformed, T.StringType())])
        options = {"columnNameOfCorruptRecord": malformed, **options}
    defaults = (DELIMITED if fmt == "csv" else {}) | ({"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss"} if text else {})
    rows = spark.read.schema(schema).format(fmt).options(**defaults | options).load(paths)
    numbers = [f.name for f in schema.fields if isinstance(f.dataType, T.DoubleType)]
    return rows.withColumns({name: F.nanvl(name, F.lit(None).cast("double")) for name in numbers})


def scan_export_files(spark: SparkSession, path: str, source: str, line_end: str = "\n") -> DataFrame:
    """Lines of raw exports in delimited text files, every field as text.

    ``path`` holds one folder ``<source>=<name>`` per export.  Records end with ``line_end``;
    files whose records end otherwise are refused, since line breaks inside fields would
    not come back as they were.  A file is read by one task, because only its beginning tells
    whether a line break stands in quotes.  Besides the fields there are ``file_name`` and
    ``malformed``, the whole record if it has too few or too many fields.
    """
    text = ["line_id", *EXPORT_TEXT_FIELDS, "malformed", source]
    schema = T.StructType([T.StructField(name, T.StringType()) for name in text])
    lines = spark.read.schema(schema).options(
        **DELIMITED | {"lineSep": line_end, "columnNameOfCorruptRecord": "malformed"}).csv(path)
    return lines.withColumnRenamed(source, "file_name")
