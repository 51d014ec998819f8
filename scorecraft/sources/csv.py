"""CSV at the edges: header files with doubled-quote escaping, Windows-1252
text, and folders of files whose headers list the columns in different orders.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T


def _cp1252_high_block() -> tuple[str, str]:
    """Bytes 0x80-0x9F read as Latin-1, and the Windows-1252 characters they
    stand for (bytes Windows-1252 leaves undefined keep their Latin-1 value)."""
    latin, windows = [], []
    for b in range(0x80, 0xA0):
        try:
            ch = bytes([b]).decode("cp1252")
        except UnicodeDecodeError:
            continue
        latin.append(chr(b))
        windows.append(ch)
    return "".join(latin), "".join(windows)


_LATIN_HIGH, _CP1252_HIGH = _cp1252_high_block()


def read_csv(spark: SparkSession, path: str, schema: T.StructType, encoding: str = "UTF-8",
             null_value: str = "") -> DataFrame:
    """Header CSV with a declared schema; doubled quotes and line breaks inside quoted fields.

    Spark reads such a file in one task, so keep single files of moderate size.
    """
    return (
        spark.read.schema(schema)
        .option("header", True)
        .option("escape", '"')
        .option("encoding", encoding)
        .option("nullValue", null_value)
        .option("mode", "PERMISSIVE")
        .option("multiLine", True)
        .csv(path)
    )


def read_windows1252_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """Header CSV written in Windows-1252.

    The file is scanned as Latin-1, which maps every byte to one character,
    and the 0x80-0x9F block (where Windows-1252 puts dashes, curly quotes and
    the euro sign) is translated to its Windows-1252 characters.  This leaves
    the session's charset settings alone.
    """
    raw = read_csv(spark, path, schema, encoding="ISO-8859-1")
    cols = []
    for f in schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType):
            c = F.translate(c, _LATIN_HIGH, _CP1252_HIGH)
        cols.append(c.alias(f.name))
    return raw.select(*cols)


def write_csv(df: DataFrame, path: str, encoding: str = "UTF-8") -> None:
    """Header CSV, doubled-quote escaping, missing values as empty fields; text keeps its outer spaces."""
    (
        df.write.mode("errorifexists")
        .option("header", True)
        .option("escape", '"')
        .option("encoding", encoding)
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_csv_folder(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    pattern: str = "*.csv",
    name_of: Callable[[Column], Column] = F.trim,
) -> DataFrame:
    """Every CSV file under ``folder`` stacked, values aligned by column name.

    Each file's first line names its columns, so files may order them
    differently or lack some (missing columns are null).  A value belongs to the
    name at its own place in the header; cells under a blank name are left out,
    and of a repeated name the first column counts.  ``name_of`` turns a header cell into
    the name it stands for: by default its text without outer spaces;
    ``clean_name`` reads headers written in other ways.  Empty text is null.  Quoted cells may hold line
    breaks, so each file is read in one task.  A file's header is its first row,
    found by a grouped reduction per file and joined back to that file's rows.
    """
    # No row has more cells than the line with the most commas, taken over all files.
    lines = spark.read.option("pathGlobFilter", pattern).option("recursiveFileLookup", True).text(folder)
    commas = lines.agg(F.max(F.length("value") - F.length(F.replace("value", F.lit(","))))).first()[0]
    width = (commas or 0) + 1
    wide = T.StructType([T.StructField(f"c{i}", T.StringType()) for i in range(width)])
    cells = F.array(*[F.col(f"c{i}") for i in range(width)])
    rows = (
        spark.read.schema(wide)
        .option("header", False)
        .option("escape", '"')
        .option("mode", "PERMISSIVE")
        .option("multiLine", True)
        .option("pathGlobFilter", pattern)
        .option("recursiveFileLookup", True)
        .csv(folder)
        .select(
            F.col("_metadata.file_path").alias("_file"),
            F.monotonically_increasing_id().alias("_pos"),
            cells.alias("_cells"),
        )
    )
    headers = (
        rows.groupBy("_file")
        .agg(F.min_by(F.struct("_pos", "_cells"), "_pos").alias("_h"))
        .select("_file", F.col("_h._pos").alias("_hpos"),
                F.transform("_h._cells", lambda c: name_of(c)).alias("_names"))
    )
    data = rows.join(headers, "_file").filter(F.col("_pos") != F.col("_hpos"))
    out = []
    for f in schema.fields:
        v = F.get("_cells", F.array_position("_names", f.name).cast("int") - 1)
        if not isinstance(f.dataType, T.StringType):
            v = F.trim(v).try_cast(f.dataType)
        else:
            v = F.nullif(v, F.lit(""))
        out.append(v.alias(f.name))
    return data.select(*out)
