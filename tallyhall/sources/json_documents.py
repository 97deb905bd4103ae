"""Write a JSON document of any size without collecting it on a single node.

The document is an object of *sections*, each a list of names or a map from names to numbers. Each row is
rendered as one line, including punctuation, and Spark writes the sorted lines to text files. Concatenating
those files in filename order produces the document. A small document is a single file.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    concat,
    create_map,
    lit,
    posexplode,
    stack,
    substring,
    when,
)

from tallyhall.functions.text import json_string
from tallyhall.operators.joins import skew_join
from tallyhall.sources.tables import replacing

LIST = "[]"
MAP = "{}"

_INDENT = " " * 4
_HEADING, _MEMBERS, _ENDING = range(3)


def write_document(
    items: DataFrame, path: str, sections: Mapping[str, str] | None = None
) -> None:
    """Write `items` (columns `section`, `name` and `amount`) to a directory, overwriting any existing document.

    `sections` defines which sections appear (even if empty), their order, and whether each is a `LIST`
    or a `MAP`. If omitted, every section in `items` is written as a map, in key order. Names are sorted.
    """
    outline = _build_outline(items, sections)
    last_section = (
        items.select(F.max("section")).scalar()
        if sections is None
        else lit(list(sections)[-1])
    )
    outer_braces = items.sparkSession.sql(
        "VALUES (-1, '{'), (:after_all, '}') AS braces(position, line)",
        args={"after_all": len(sections or ()) + 1},
    )
    lines = (
        _render_member_lines(items, outline)
        .unionByName(
            _render_section_lines(outline, last_section), allowMissingColumns=True
        )
        .unionByName(outer_braces, allowMissingColumns=True)
    )
    with replacing(items.sparkSession, path) as staging_path:
        lines.orderBy("position", "section", "part", "name").select("line").write.text(
            staging_path
        )


def _render_member_lines(items: DataFrame, outline: DataFrame) -> DataFrame:
    amount_suffix = concat(
        lit(": "), coalesce(col("amount").cast("string"), lit("null"))
    )
    line = concat(
        lit(2 * _INDENT),
        json_string(col("name")),
        when(col("brackets") == MAP, amount_suffix).otherwise(""),
        _comma_unless(col("name") == col("last_name")),
    )
    joined = skew_join(items, outline, ["section"])
    return joined.select(
        "position", "section", lit(_MEMBERS).alias("part"), "name", line.alias("line")
    )


def _render_section_lines(outline: DataFrame, last_section: Column) -> DataFrame:
    opening_line = concat(
        lit(_INDENT),
        json_string(col("section")),
        lit(": "),
        substring("brackets", 1, 1),
    )
    closing_line = concat(
        lit(_INDENT),
        substring("brackets", 2, 1),
        _comma_unless(col("section") == last_section),
    )
    lines = stack(lit(2), lit(_HEADING), opening_line, lit(_ENDING), closing_line)
    return outline.select("position", "section", lines.alias("part", "line"))


def _build_outline(items: DataFrame, sections: Mapping[str, str] | None) -> DataFrame:
    """Return one row per section with its position, its brackets and the name of its last member."""
    observed_sections = items.groupBy("section").agg(F.max("name").alias("last_name"))
    if sections is None:
        return observed_sections.withColumns({"position": lit(0), "brackets": lit(MAP)})
    brackets_by_section = create_map(
        *[lit(text) for entry in sections.items() for text in entry]
    )
    declared_sections = items.sparkSession.range(1, numPartitions=1).select(
        posexplode(brackets_by_section).alias("position", "section", "brackets")
    )
    # Both sides have at most one row per declared section. Broadcast to avoid shuffling a whole section to one task.
    observed_sections = broadcast(
        observed_sections.filter(col("section").isin(*sections))
    )
    return broadcast(declared_sections.join(observed_sections, "section", "left"))


def _comma_unless(is_last: Column) -> Column:
    return when(is_last, "").otherwise(",")
