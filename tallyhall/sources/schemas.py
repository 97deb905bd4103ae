"""Explicit schemas for the input tables, which avoid the extra read that schema inference requires."""

from pyspark.sql.types import (
    BinaryType,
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

GAMES_YEARS = (2012, 2016, 2020)


def _build_schema(**columns: type[DataType]) -> StructType:
    return StructType(
        [StructField(name, data_type()) for name, data_type in columns.items()]
    )


# One row per athlete and event. There is no year column: each edition of the games has its own table.
ATHLETE_ENTRIES_SCHEMA = _build_schema(
    id=StringType,
    name=StringType,
    dob=DateType,
    height_m=DoubleType,
    weight_kg=IntegerType,
    sport=StringType,
    country=StringType,
    num_followers=IntegerType,
    num_articles=IntegerType,
    personal_best=DoubleType,
    event=StringType,
    coach_id=StringType,
)

# One row per coach and sport.
COACHES_SCHEMA = _build_schema(
    id=StringType,
    name=StringType,
    sport=StringType,
    age=IntegerType,
    years_of_experience=IntegerType,
    country=StringType,
    contract_id=StringType,
    certification_committee=StringType,
)

# One row per medal. `id` is the athlete ID and `country` is the host country.
MEDALS_SCHEMA = _build_schema(
    id=StringType,
    sport=StringType,
    event=StringType,
    year=IntegerType,
    country=StringType,
    medal=StringType,
)

# One row per raw line. `seq` is unique and is the sole ordering key.
LOG_SCHEMA = _build_schema(seq=LongType, logged_at=TimestampType, line=StringType)

# One row per delivery. `topic` and `seq` identify a message; a redelivery is an exact duplicate row.
MESSAGES_SCHEMA = _build_schema(
    seq=LongType, topic=StringType, sent_at=TimestampType, payload=BinaryType
)


def athlete_table(year: int) -> str:
    """Return the name of the athlete entries table for the given year."""
    return f"athletes_{year}"


TABLE_SCHEMAS = {
    **{athlete_table(year): ATHLETE_ENTRIES_SCHEMA for year in GAMES_YEARS},
    "coaches": COACHES_SCHEMA,
    "medals": MEDALS_SCHEMA,
    "judge_log": LOG_SCHEMA,
    "judge_messages": MESSAGES_SCHEMA,
    "social_log": LOG_SCHEMA,
    "season_log": LOG_SCHEMA,
}
