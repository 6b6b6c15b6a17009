"""Raw player and season tables, read as text and typed by column name.

Raw exports can be CSV (Latin-1, header row, the way the source system writes
them) or Parquet holding the same text columns.  Columns are selected by
name; an absent optional column reads as all NULL.  Rows that fail validation
are counted with an ``Observation`` while the accepted rows flow on, so the
count costs no extra pass over the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from rinkgraph.functions import sqltext
from rinkgraph.functions.text import clean_text, present, to_decimal_text, to_integer_text

PLAYER_COLUMNS = (
    "PLAYER_ID", "FIRST_NAME", "LAST_NAME", "DATE_OF_BIRTH", "PLACE_OF_BIRTH", "NATIONALITY",
    "SHOOTS", "HEIGHT_CM", "WEIGHT_KG", "DRAFT_YEAR", "DRAFT_ROUND", "DRAFT_OVERALL",
)
SEASON_COLUMNS = (
    "PLAYER_ID", "PLAYER_URL", "LEAGUE", "LEAGUE_YEAR", "TEAM_NAME", "PRIMARY_POS",
    "GP", "G", "A", "P", "PPG", "PIM", "PLUS_MINUS",
)
# Some exports name the plus/minus column with its symbol.
COLUMN_ALIASES = {"+/-": "PLUS_MINUS"}


class MissingInputError(FileNotFoundError):
    """An input table that a job needs is absent."""


def read_export(spark: SparkSession, path: str) -> DataFrame:
    """Read one raw table as text columns, named as in the file; CSV by extension, else Parquet.

    Quoted CSV cells may hold line breaks, so Spark reads each CSV file in one
    task: large exports should come as a folder of files.  In files whose lines
    end with CR LF, such a break inside a cell becomes LF.
    """
    try:
        if path.lower().endswith((".csv", ".csv.gz")):
            return (
                spark.read.option("header", True).option("encoding", "ISO-8859-1")
                .option("escape", '"').option("multiLine", True).option("inferSchema", False).csv(path)
            )
        return spark.read.parquet(path)
    except Exception as exc:
        if "PATH_NOT_FOUND" in str(exc) or "does not exist" in str(exc):
            raise MissingInputError(f"input table not found: {path}") from exc
        raise


def read_table(spark: SparkSession, path: str) -> DataFrame:
    """Read one raw table as text columns under their usual names."""
    df = read_export(spark, path)
    for old, new in COLUMN_ALIASES.items():
        if old in df.columns and new not in df.columns:
            df = df.withColumnRenamed(old, new)
    return df


def select_raw(df: DataFrame, names: tuple[str, ...]) -> DataFrame:
    """The named columns as text; absent ones become NULL."""
    have = set(df.columns)
    return df.select(*[
        (F.col(n).cast("string") if n in have else F.lit(None).cast("string")).alias(n) for n in names
    ])


PLAYER_NUMBERS = ("HEIGHT_CM", "WEIGHT_KG", "DRAFT_YEAR", "DRAFT_ROUND", "DRAFT_OVERALL")
SEASON_NUMBERS = ("GP", "G", "A", "P", "PIM", "PLUS_MINUS")


def _trimmed(names: tuple[str, ...]) -> list:
    """Trimmed, missing-aware text of numeric cells, computed once per cell."""
    return [clean_text(n).alias(f"_t_{n}") for n in names]


def player_records(raw: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Typed player records; rows whose PLAYER_ID does not convert are dropped."""
    numbers = ("PLAYER_ID",) + PLAYER_NUMBERS
    df = select_raw(raw, PLAYER_COLUMNS).select("*", *_trimmed(numbers)).select(
        to_integer_text(F.col("_t_PLAYER_ID")).alias("player_id"),
        clean_text("FIRST_NAME").alias("first_name"),
        clean_text("LAST_NAME").alias("last_name"),
        present("DATE_OF_BIRTH").alias("date_of_birth"),
        clean_text("PLACE_OF_BIRTH").alias("place_of_birth"),
        clean_text("NATIONALITY").alias("nationality"),
        clean_text("SHOOTS").alias("shoots"),
        *[to_integer_text(F.col(f"_t_{c}")).alias(c.lower()) for c in PLAYER_NUMBERS],
    )
    if observation is not None:
        df = df.observe(observation, F.count(F.lit(1)).alias("rows"),
                        F.count_if(F.col("player_id").isNull()).alias("rejected"))
    return df.where(F.col("player_id").isNotNull())


def season_records(raw: DataFrame, observation: Observation | None = None) -> DataFrame:
    """Typed season lines; lines without player id, league or season are dropped."""
    numbers = ("PLAYER_ID",) + SEASON_NUMBERS + ("PPG",)
    df = select_raw(raw, SEASON_COLUMNS).select("*", *_trimmed(numbers)).select(
        to_integer_text(F.col("_t_PLAYER_ID")).alias("player_id"),
        present("LEAGUE").alias("league"),
        present("LEAGUE_YEAR").alias("league_year"),
        clean_text("TEAM_NAME").alias("team_name"),
        clean_text("PRIMARY_POS").alias("primary_pos"),
        clean_text("PLAYER_URL").alias("player_url"),
        *[to_integer_text(F.col(f"_t_{c}")).alias(c.lower()) for c in SEASON_NUMBERS],
        to_decimal_text(F.col("_t_PPG")).alias("ppg"),
    )
    ok = F.col("player_id").isNotNull() & F.col("league").isNotNull() & F.col("league_year").isNotNull()
    if observation is not None:
        df = df.observe(observation, F.count(F.lit(1)).alias("rows"), F.count_if(~ok).alias("rejected"))
    return df.where(ok)


def read_player_records(spark: SparkSession, path: str, observation: Observation | None = None) -> DataFrame:
    return player_records(read_table(spark, path), observation)


def read_season_records(spark: SparkSession, path: str, observation: Observation | None = None) -> DataFrame:
    return season_records(read_table(spark, path), observation)


# Reference SQL (DuckDB, over the raw tables as views) of the typed readers.
READ_PLAYER_RECORDS_SQL = f"SELECT * FROM {sqltext.player_rows()}"
READ_SEASON_RECORDS_SQL = f"SELECT * FROM {sqltext.season_rows()}"
