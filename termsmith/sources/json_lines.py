"""JSON-lines corpora: one JSON object per line with id, title, url and text.

Reading keeps every physical line with its file and 1-based line number, so
each rejected line can be traced.  Parsing is done by Spark's JSON variant
functions, never in Python:

* a line is a record when it holds exactly one JSON object (JSON whitespace
  around it allowed).  The line is parsed as the first of two array items, the
  second being the line's own hash: whatever follows the object, even a
  closing bracket, keeps that hash from being the second and last item;
* ``id`` must be a JSON integer or a string of decimal digits with an
  optional leading minus, within the signed 64-bit range; fractions,
  exponents, letters and larger numbers are bad ids;
* ``title`` and ``url`` are kept only when they are JSON strings;
* ``text`` is a JSON string, or a JSON number exactly as written (``1.50``
  stays ``1.50``).

Rejected lines get the first reason that applies: ``malformed_json``,
``bad_id``, ``missing_text`` (text absent or null), ``missing_metadata``
(title or url absent or null).  A line without a title is reported but its
text is still indexed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

INTEGER_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
NUMBER_PREFIXES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DECIMAL", "DOUBLE", "FLOAT")


def _field(obj: Column, name: str) -> Column:
    return F.try_variant_get(obj, f"$.{name}", "variant")


def _kind(v: Column) -> Column:
    return F.schema_of_variant(v)


def _absent(v: Column) -> Column:
    """True when a field is missing or JSON null."""
    return v.isNull() | (_kind(v) == "VOID")


def _is_number(kind: Column) -> Column:
    cond = F.lit(False)
    for p in NUMBER_PREFIXES:
        cond = cond | kind.startswith(p)
    return cond


def _with_quoted_numbers(line: Column) -> Column:
    """JSON whose numbers have become strings of the same characters.

    Escapes are blanked first, so that every string ends at its next quote.
    Raw control characters cannot occur in valid JSON and serve as marks.
    """
    plain = F.regexp_replace(line, r"(?s)\\.", "__")
    marked = F.regexp_replace(plain, r'("[^"]*+")|(-?[0-9][0-9.eE+-]*+)', "$1\u0001$2\u0001")
    return F.replace(F.replace(marked, F.lit("\u0001\u0001"), F.lit("")), F.lit("\u0001"), F.lit('"'))


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse (file_name, line_no, line) rows into typed records.

    Returns (file_name, line_no, line, ok, doc_id, title, url, text, reason):
    ``ok`` when the line is an object with a valid id, value columns NULL
    otherwise; ``reason`` is the first reject reason or NULL.
    """
    mark = F.sha2("line", 256)
    wrapped = F.try_parse_json(F.concat(F.lit("["), F.col("line"), F.lit(',"'), mark, F.lit('"]')))
    items = F.try_variant_get(wrapped, "$", "array<variant>")
    staged = lines.select("file_name", "line_no", "line", items.alias("_items"))
    obj = F.get("_items", F.lit(0))
    alone = (F.array_size("_items") == 2) & (F.try_variant_get(F.get("_items", F.lit(1)), "$", "string") == mark)
    is_object = F.coalesce(alone & _kind(obj).startswith("OBJECT"), F.lit(False))
    staged = staged.select("file_name", "line_no", "line", is_object.alias("_object"),
                           F.when(is_object, obj).alias("_obj"))
    obj = F.col("_obj")
    id_v, title_v, url_v, text_v = (_field(obj, n) for n in ("id", "title", "url", "text"))
    id_kind = _kind(id_v)
    id_text = F.try_variant_get(id_v, "$", "string")
    parsed = staged.select(
        "file_name", "line_no", "line", "_object",
        id_kind.alias("_id_kind"), id_text.alias("_id_text"),
        F.when(_kind(title_v) == "STRING", F.try_variant_get(title_v, "$", "string")).alias("title"),
        F.when(_kind(url_v) == "STRING", F.try_variant_get(url_v, "$", "string")).alias("url"),
        F.when(_kind(text_v) == "STRING", F.try_variant_get(text_v, "$", "string"))
        .when(_is_number(_kind(text_v)), F.try_variant_get(F.try_parse_json(_with_quoted_numbers(F.col("line"))), "$.text", "string"))
        .alias("text"),
        _absent(text_v).alias("_no_text"),
        (_absent(title_v) | _absent(url_v)).alias("_no_meta"),
    )
    as_long = F.expr("try_cast(_id_text AS BIGINT)")
    from_string = F.when((F.col("_id_kind") == "STRING") & F.col("_id_text").rlike(r"^-?[0-9]+\z"), as_long)
    doc_id = F.when(F.col("_id_kind").isin(*INTEGER_TYPES), as_long).otherwise(from_string)
    parsed = parsed.withColumn("doc_id", doc_id)
    ok = F.col("_object") & F.col("doc_id").isNotNull()
    reason = (F.when(~F.col("_object"), "malformed_json")
              .when(F.col("doc_id").isNull(), "bad_id")
              .when(F.col("_no_text"), "missing_text")
              .when(F.col("_no_meta"), "missing_metadata"))
    return parsed.select(
        "file_name", "line_no", "line", ok.alias("ok"),
        *[F.when(ok, F.col(c)).alias(c) for c in ("doc_id", "title", "url", "text")],
        reason.alias("reason"))


def corpus_records(parsed: DataFrame) -> DataFrame:
    """(file_name, line_no, ok, doc_id, title, url, text): one row per line."""
    return parsed.select("file_name", "line_no", "ok", "doc_id", "title", "url", "text")


def rejects(parsed: DataFrame) -> DataFrame:
    """(file_name, line_no, raw, reason) of every line with a reject reason."""
    return (parsed.filter(F.col("reason").isNotNull())
            .select("file_name", "line_no", F.col("line").alias("raw"), "reason"))


def valid_records(parsed: DataFrame) -> DataFrame:
    """(doc_id, title, url, text) of lines that are objects with a valid id."""
    return parsed.filter("ok").select("doc_id", "title", "url", "text")


def read_corpus_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read every file under ``folder`` as (file_name, line_no, line).

    Files are read in splits in parallel.  A line's number is its index
    within its split plus the number of lines in the earlier splits of the
    same file: split sizes form a small table (one row per split) whose
    running sum gives each split's first line number.  ``file_name`` is the
    path relative to ``folder``.
    """
    raw = (spark.read.option("recursiveFileLookup", "true").text(folder)
           .select(F.col("value").alias("line"),
                   F.col("_metadata.file_path").alias("_path"),
                   F.col("_metadata.file_block_start").alias("_block"),
                   F.monotonically_increasing_id().alias("_seq")))
    return lines_with_numbers(raw, folder)


def lines_with_numbers(raw: DataFrame, folder: str) -> DataFrame:
    """Number lines of (line, _path, _block, _seq) rows within their files."""
    in_block = Window.partitionBy("_path", "_block").orderBy("_seq")
    numbered = raw.withColumn("_i", F.row_number().over(in_block))
    sizes = numbered.groupBy("_path", "_block").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_path").orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_path", "_block", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_off"))
    prefix = folder.rstrip("/") + "/"
    rel = F.regexp_replace(F.col("_path"), r"^.*?" + _regex_quote(prefix.split(":", 1)[-1].lstrip("/")), "")
    return (numbered.join(offsets, ["_path", "_block"])
            .select(rel.alias("file_name"), (F.col("_off") + F.col("_i")).cast("long").alias("line_no"), "line"))


def _regex_quote(s: str) -> str:
    out = []
    for ch in s:
        out.append("\\" + ch if ch in r".^$*+?()[]{}|\\" else ch)
    return "".join(out)
