"""State kept across export runs: user exemption flags, target accounts and the ledger.

Earlier exporters left plain text files (one entry per line). Those lines are
parsed here, and our own state is kept as versioned Parquet tables below a
state folder:

    <state>/ledger/run_id=<n>/            exported keys with export, id and batch
    <state>/users/version=<n>/exemption/  user_key, exempt
    <state>/users/version=<n>/account/    email, account_id
    <state>/users/version=<n>/_COMMITTED  written last; readers ignore uncommitted versions
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Characters Python's str.strip() removes: ASCII white space, the separators
# 0x1c-0x1f and the Unicode space characters.
_WS = r"[\s\x{1c}-\x{1f}\x{85}\x{a0}\x{1680}\x{2000}-\x{200a}\x{2028}\x{2029}\x{202f}\x{205f}\x{3000}]"

LEDGER_SCHEMA = T.StructType(
    [
        T.StructField("key", T.StringType()),
        T.StructField("export", T.StringType()),
        T.StructField("external_id", T.LongType()),
        T.StructField("batch_no", T.LongType()),
        T.StructField("run_id", T.LongType()),
    ]
)
EXEMPTION_SCHEMA = "user_key STRING, exempt BOOLEAN"
ACCOUNT_SCHEMA = "email STRING, account_id STRING"


def strip(col: F.Column) -> F.Column:
    """Text without white space at its ends."""
    return F.regexp_replace(col, f"^{_WS}+|{_WS}+$", "")


def _split_pairs(lines: DataFrame) -> DataFrame:
    """(line_no, k, v): stripped lines split at their first comma; lines without one are skipped."""
    stripped = lines.select("line_no", strip(F.col("line")).alias("s"))
    return stripped.where(F.instr("s", ",") > 0).select(
        "line_no",
        F.substring_index("s", ",", 1).alias("k"),
        F.substr(F.col("s"), F.instr("s", ",") + 1).alias("v"),
    )


def read_exemption_state(lines: DataFrame) -> DataFrame:
    """user_key, exempt: the last line of each key wins; only the exact text True is true."""
    pairs = _split_pairs(lines)
    return pairs.groupBy(F.col("k").alias("user_key")).agg(
        (F.max_by("v", "line_no") == "True").alias("exempt")
    )


def read_account_state(lines: DataFrame) -> DataFrame:
    """email, account_id: everything after the first comma; the last line of each email wins."""
    pairs = _split_pairs(lines)
    return pairs.groupBy(F.col("k").alias("email")).agg(
        F.max_by("v", "line_no").alias("account_id")
    )


def read_ledger(lines: DataFrame) -> DataFrame:
    """Distinct whole, unstripped line texts: the keys an earlier run exported."""
    return lines.select(F.col("line").alias("key")).distinct()


def imported_ledger(lines: DataFrame) -> DataFrame:
    """Ledger lines in the ledger table shape; they carry no export, id or batch."""
    return read_ledger(lines).select(
        "key",
        F.lit(None).cast("string").alias("export"),
        F.lit(None).cast("bigint").alias("external_id"),
        F.lit(None).cast("bigint").alias("batch_no"),
        F.lit(None).cast("bigint").alias("run_id"),
    )


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def list_dirs(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isDirectory()]


def list_files(spark: SparkSession, path: str) -> list[str]:
    fs, p = _fs(spark, path)
    if not fs.exists(p):
        return []
    return [s.getPath().getName() for s in fs.listStatus(p) if s.isFile()]


def touch(spark: SparkSession, path: str) -> None:
    fs, p = _fs(spark, path)
    fs.create(p, True).close()


def read_state_ledger(spark: SparkSession, state_dir: str) -> DataFrame:
    """Every ledger row our runs appended (empty before the first run)."""
    path = f"{state_dir.rstrip('/')}/ledger"
    if not list_dirs(spark, path):
        return spark.createDataFrame([], LEDGER_SCHEMA)
    return spark.read.schema(LEDGER_SCHEMA).parquet(path)


def read_imported_ledger(spark: SparkSession, state_dir: str) -> DataFrame:
    """Keys that migrate_state_files() brought into the state folder; none if it never ran."""
    path = f"{state_dir.rstrip('/')}/imported_ledger"
    if not path_exists(spark, path):
        return spark.createDataFrame([], "key string")
    return spark.read.schema(LEDGER_SCHEMA).parquet(path).select("key")


def append_ledger(entries: DataFrame, state_dir: str, run_id: int) -> None:
    """Append one run's ledger rows; a replay of the same run replaces only its own rows."""
    out = entries.select(
        "key", "export", "external_id", "batch_no", F.lit(run_id).cast("bigint").alias("run_id")
    )
    (
        out.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("run_id")
        .parquet(f"{state_dir.rstrip('/')}/ledger")
    )


def next_run_id(spark: SparkSession, state_dir: str) -> int:
    runs = [
        int(d.split("=", 1)[1])
        for d in list_dirs(spark, f"{state_dir.rstrip('/')}/ledger")
        if d.startswith("run_id=")
    ]
    return max(runs, default=0) + 1


def latest_user_state_version(spark: SparkSession, state_dir: str) -> int | None:
    base = f"{state_dir.rstrip('/')}/users"
    versions = sorted(
        (int(d.split("=", 1)[1]) for d in list_dirs(spark, base) if d.startswith("version=")),
        reverse=True,
    )
    for v in versions:
        if path_exists(spark, f"{base}/version={v}/_COMMITTED"):
            return v
    return None


def read_user_state(spark: SparkSession, state_dir: str) -> tuple[DataFrame, DataFrame] | None:
    """(exemption, account) of the newest committed version, or None when there is none."""
    v = latest_user_state_version(spark, state_dir)
    if v is None:
        return None
    base = f"{state_dir.rstrip('/')}/users/version={v}"
    return (
        spark.read.schema(EXEMPTION_SCHEMA).parquet(f"{base}/exemption"),
        spark.read.schema(ACCOUNT_SCHEMA).parquet(f"{base}/account"),
    )


def write_user_state(
    spark: SparkSession, state: DataFrame, state_dir: str
) -> tuple[int, DataFrame]:
    """Write refreshed user state (kind, k, v rows) as a new version.

    The previous version stays readable until the marker of the new one is
    written. Returns the version and (kind, n) counts of entries written.
    """
    current = latest_user_state_version(spark, state_dir)
    version = (current or 0) + 1
    base = f"{state_dir.rstrip('/')}/users/version={version}"
    exemption = state.where(F.col("kind") == "exemption").select(
        F.col("k").alias("user_key"), (F.col("v") == "True").alias("exempt")
    )
    account = state.where(F.col("kind") == "account").select(
        F.col("k").alias("email"), F.col("v").alias("account_id")
    )
    exemption.write.mode("overwrite").parquet(f"{base}/exemption")
    account.write.mode("overwrite").parquet(f"{base}/account")
    touch(spark, f"{base}/_COMMITTED")
    ex = spark.read.schema(EXEMPTION_SCHEMA).parquet(f"{base}/exemption")
    ac = spark.read.schema(ACCOUNT_SCHEMA).parquet(f"{base}/account")
    counts = (
        ex.select(F.lit("exemption").alias("kind"))
        .unionByName(ac.select(F.lit("account").alias("kind")))
        .groupBy("kind")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return version, counts


def migrate_state_files(
    spark: SparkSession,
    exemption_lines: DataFrame,
    account_lines: DataFrame,
    ledger_lines: DataFrame,
    state_dir: str,
) -> DataFrame:
    """Convert the three earlier text state files into state tables.

    Writes the user state as version 1 style tables and the imported ledger,
    then returns the written entries as (kind, k, v).
    """
    ex = read_exemption_state(exemption_lines)
    ac = read_account_state(account_lines)
    rows = ex.select(
        F.lit("exemption").alias("kind"),
        F.col("user_key").alias("k"),
        F.when(F.col("exempt"), "True").otherwise("False").alias("v"),
    ).unionByName(
        ac.select(F.lit("account").alias("kind"), F.col("email").alias("k"), F.col("account_id").alias("v"))
    )
    write_user_state(spark, rows, state_dir)
    imported_ledger(ledger_lines).write.mode("overwrite").parquet(
        f"{state_dir.rstrip('/')}/imported_ledger"
    )
    base = state_dir.rstrip("/")
    v = latest_user_state_version(spark, state_dir)
    written_ex = spark.read.schema(EXEMPTION_SCHEMA).parquet(f"{base}/users/version={v}/exemption")
    written_ac = spark.read.schema(ACCOUNT_SCHEMA).parquet(f"{base}/users/version={v}/account")
    written_ledger = spark.read.schema(LEDGER_SCHEMA).parquet(f"{base}/imported_ledger")
    return (
        written_ex.select(
            F.lit("exemption").alias("kind"),
            F.col("user_key").alias("k"),
            F.when(F.col("exempt"), "True").otherwise("False").alias("v"),
        )
        .unionByName(
            written_ac.select(
                F.lit("account").alias("kind"), F.col("email").alias("k"), F.col("account_id").alias("v")
            )
        )
        .unionByName(
            written_ledger.select(
                F.lit("ledger").alias("kind"), F.col("key").alias("k"), F.lit(None).cast("string").alias("v")
            )
        )
    )


# Reference SQL (DuckDB dialect) for the line parsers above.

_STRIPPED_PAIRS = """
stripped AS (SELECT line_no, regexp_replace(line, '^\\s+|\\s+$', '', 'g') AS s FROM {table}),
pairs AS (
  SELECT line_no, split_part(s, ',', 1) AS k, substr(s, position(',' IN s) + 1) AS v
  FROM stripped WHERE position(',' IN s) > 0
)"""

EXEMPTION_STATE_SQL = (
    "WITH " + _STRIPPED_PAIRS.format(table="exemption_lines")
    + " SELECT k AS user_key, arg_max(v, line_no) = 'True' AS exempt FROM pairs GROUP BY k"
)

ACCOUNT_STATE_SQL = (
    "WITH " + _STRIPPED_PAIRS.format(table="account_lines")
    + " SELECT k AS email, arg_max(v, line_no) AS account_id FROM pairs GROUP BY k"
)

LEDGER_KEYS_SQL = "SELECT DISTINCT line AS key FROM ledger_lines"
