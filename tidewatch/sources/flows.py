"""Reading the raw flow export (CSV files as written by the flow meter).

Every file has its own header: column order and spelling may differ from file to
file ('Flow Bytes/s', 'Fwd Header Length' twice, natively underscored
'Init_Win_bytes_forward').  Names are brought to the canonical lower-snake form by one
rule, a repeated name getting a '_1' suffix, and values are found by name.

A quoted value may hold commas, quotes and line breaks, so a line break ends a row only
where the quotes before it pair up.  Files are read in splits by many tasks; each split
counts its quotes, and the sums over earlier splits tell where its first row begins.
Rows are numbered by their place in the file, the header being row 1.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tidewatch.functions.shipping import ship_with_tasks
from tidewatch.schema import FEATURES, FLOW_RECORDS_SCHEMA
from tidewatch.session import new_run_dir
from tidewatch.sources.tables import SourceError

ship_with_tasks(__name__)

def canonical_name(name: str) -> str:
    """Canonical spelling of one export header (trim, lower, '/s' → '_per_s', '/bulk' → '_per_bulk', '/', '.', ' ' → '_')."""
    n = name.strip().lower().replace("/s", "_per_s").replace("/bulk", "_per_bulk")
    for ch in "/. ":
        n = n.replace(ch, "_")
    return n


def canonical_columns(names: Sequence[str]) -> list[str]:
    """Canonical names for a header row; a repeated name gets '_1', '_2', … in order."""
    seen: dict[str, int] = {}
    out = []
    for raw in names:
        base = canonical_name(raw)
        k = seen.get(base, 0)
        out.append(base if k == 0 else f"{base}_{k}")
        seen[base] = k + 1
    return out


def _layout(header: Sequence[str]) -> list[int | None]:
    """Where each feature and, last, the label stand in a file with this header (from 1), if they do."""
    names = canonical_columns(header)
    return [names.index(c) + 1 if c in names else None for c in [*FEATURES, "label"]]


# A quoted value or one without commas, and the comma after it.
_FIELD = r'("(?:[^"]++|"")*+"|[^,]*+),'


def _fields(record: Column) -> Column:
    """The values of a CSV row as text."""
    raw = F.regexp_extract_all(F.concat(record, F.lit(",")), F.lit(_FIELD), F.lit(1))
    inner = lambda f: F.replace(F.substring(f, F.lit(2), F.length(f) - 2), F.lit('""'), F.lit('"'))
    return F.transform(raw, lambda f: F.when(f.startswith('"'), inner(f)).otherwise(f))


def _stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once and read back, so that Spark knows its real size when it plans a join."""
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def export_rows(spark: SparkSession, path: str) -> DataFrame:
    """(source_file, file, line_no, record, early) for every row of the CSV files under ``path``, headers included.

    Folders named ``source_file=<name>`` name their files; else the file name does.  Blank lines
    are no rows.  A quote that is never closed takes the rest of its file into one row.
    Every header is among the few ``early`` rows, which are found without reading the others.
    """
    try:
        text = spark.read.option("lineSep", "\n").text(path)
        files = text.inputFiles()
    except AnalysisException as exc:
        raise SourceError(f"flow export not found at {path}") from exc
    if not files:
        raise SourceError(f"flow export at {path} holds no file")
    source = F.col("source_file").cast("string") if "source_file" in text.columns else F.col("_metadata.file_name")
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    lines = text.select(
        source.alias("source_file"), F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("split"),
        F.monotonically_increasing_id().alias("seq"), "value", quotes.alias("quotes"),
    )
    # Inside a split, which one task has read, so its size is bounded: quotes before each line, and the rows
    # that begin up to it if the split begins outside (0) or inside (1) a quoted value.
    order = Window.partitionBy("file", "split").orderBy("seq")
    filled = ~F.col("value").rlike(r"^\s*$")
    lines = lines.withColumn("before", F.sum("quotes").over(order) - F.col("quotes"))
    starts = [F.count_if(filled & (F.col("before") % 2 == side)).over(order) for side in (0, 1)]
    lines = lines.withColumns({"starts_0": starts[0], "starts_1": starts[1]})
    lines = _stored(lines, "export-lines")

    # One row for each split: its state at the beginning follows from the earlier ones of its file.
    earlier = Window.partitionBy("file").orderBy("split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (
        lines.groupBy("file", "split").agg(F.sum("quotes").alias("q"), F.max("starts_0").alias("n_0"), F.max("starts_1").alias("n_1"))
        .withColumn("open", F.coalesce(F.sum("q").over(earlier), F.lit(0)) % 2)
        .withColumn("rows", F.coalesce(F.sum(F.when(F.col("open") == 0, F.col("n_0")).otherwise(F.col("n_1"))).over(earlier), F.lit(0)))
        .select("file", "split", "open", "rows")
    )
    splits = _stored(splits, "export-splits")
    inside = (F.col("before") + F.col("open")) % 2 == 1
    line_no = F.col("rows") + F.when(F.col("open") == 0, F.col("starts_0")).otherwise(F.col("starts_1"))
    placed = lines.join(splits, ["file", "split"]).select(
        "source_file", "file", "split", "seq", "value", "starts_0", line_no.alias("line_no"), (inside | (F.col("quotes") % 2 == 1)).alias("in_part"), inside.alias("inside")
    ).where(F.col("inside") | filled)
    parts = F.array_sort(F.collect_list(F.struct("split", "seq", "value")))
    joined = placed.where("in_part").groupBy("source_file", "file", "line_no").agg(
        F.array_join(F.transform(parts, lambda p: p["value"]), "\n").alias("record")
    )
    joined = _stored(joined.withColumn("early", F.lit(True)), "export-joined")
    # No quote stands before a header, so one of a single line is the first row that begins in its split.
    early = F.col("starts_0") == 1
    whole = placed.where("NOT in_part").select("source_file", "file", "line_no", F.col("value").alias("record"), early.alias("early"))
    return whole.unionByName(joined).withColumn("record", F.regexp_replace("record", r"\r$", ""))


def parse_export(spark: SparkSession, path: str) -> DataFrame:
    """Every data row under ``path``: source_file, line_no, record, malformed, and values as text in the order of FEATURES and label.

    A row is malformed if it has not as many fields as its file's header; its values are null then.
    """
    rows = export_rows(spark, path)
    layout = F.udf(_layout, "array<int>", useArrow=False)
    headers = rows.where("early AND line_no = 1").select("file", _fields(F.col("record")).alias("names")).select(
        "file", F.size("names").alias("width"), layout("names").alias("places")
    )
    headers = _stored(headers, "export-headers")
    split = rows.where("line_no > 1").withColumn("fields", _fields(F.col("record"))).join(headers, "file")
    malformed = F.size("fields") != F.col("width")
    values = F.transform("places", lambda p: F.nullif(F.try_element_at("fields", p), F.lit("")))
    return split.select("source_file", "line_no", "record", malformed.alias("malformed"), F.when(~malformed, values).alias("values"))


def typed_columns(values: str = "values") -> list[Column]:
    """The features in their declared types and the label, from the values that :func:`parse_export` gives."""
    types = {f.name: f.dataType for f in FLOW_RECORDS_SCHEMA.fields}
    text = lambda i: F.get(F.col(values), F.lit(i))
    numbers = [F.coalesce(text(i).try_cast(types[f]), text(i).try_cast("double").try_cast(types[f])).alias(f) for i, f in enumerate(FEATURES)]
    return [*numbers, text(len(FEATURES)).alias("label")]


def read_flow_csv(spark: SparkSession, path: str) -> DataFrame:
    """The well-formed rows of the flow export under ``path`` in the flow_records layout.

    Labels keep their padding, which the source checks report, and rows their true line numbers;
    ``record_id`` is assigned from (file, line).  :func:`parse_export` has the malformed rows.
    """
    rows = parse_export(spark, path).where("NOT malformed")
    return rows.select(F.xxhash64("source_file", "line_no").alias("record_id"), "source_file", "line_no", *typed_columns())


def shuffle_rows(df: DataFrame, seed: int, id_col: str = "record_id") -> DataFrame:
    """Rows in a reproducible pseudo-random order (for exports; a DataFrame itself has no order)."""
    from tidewatch.operators.ranking import uniform_hash

    return df.withColumn("_order", uniform_hash(id_col, seed)).orderBy("_order", id_col).drop("_order")
