"""Parse the string columns of a flat extract and validate each row against the schema."""

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillstar.functions import cells
from tillstar.functions.text import array_sql
from tillstar.operators.rows import join_regions
from tillstar.schema import (
    CELLS,
    MAX_LENGTHS,
    MAX_LINE_ID,
    REQUIRED_CELLS,
    ALLOWED_VALUES,
)

_PARSERS = {
    "row_id": cells.line_id_sql,
    "order_date": cells.day_first_date_sql,
    "ship_date": cells.day_first_date_sql,
    "postal_code": cells.postal_code_sql,
    "sales": cells.amount_sql,
}
# Maps each raw column to the parsed column that `with_parsed_cells` adds alongside it.
PARSED_COLUMNS = {cell: f"parsed_{cell}" for cell in _PARSERS}

VALID = "valid"
MALFORMED = "malformed"
# The verdict for each kind of rule violation, in order of precedence.
VERDICT_BY_RULE_KIND = {
    "format": "unreadable",
    "required": "missing",
    "range": "domain",
    "list": "domain",
    "length": "too_long",
}


class ValidationRule(NamedTuple):
    """A schema validation rule.

    ``broken`` is a SQL predicate over the output of :func:`with_rule_inputs`, true on a violation.
    """

    cell: str
    kind: str
    broken: str


def _make_value_rule(cell: str, kind: str, violation_sql: str) -> ValidationRule:
    return ValidationRule(
        cell, kind, f"({violation_sql} AND NOT {cells.is_missing_sql(cell)})"
    )


RULES = (
    *(
        _make_value_rule(cell, "format", f"{parsed} IS NULL")
        for cell, parsed in PARSED_COLUMNS.items()
    ),
    *(
        ValidationRule(cell, "required", cells.is_missing_sql(cell))
        for cell in REQUIRED_CELLS
    ),
    ValidationRule("row_id", "range", f"{PARSED_COLUMNS['row_id']} > {MAX_LINE_ID}"),
    *(
        _make_value_rule(
            cell, "list", f"NOT array_contains({array_sql(values)}, {cell})"
        )
        for cell, values in ALLOWED_VALUES.items()
    ),
    _make_value_rule("region_name", "list", "region_id IS NULL"),
    *(
        ValidationRule(
            cell, "length", f"length({PARSED_COLUMNS.get(cell, cell)}) > {limit}"
        )
        for cell, limit in MAX_LENGTHS.items()
    ),
)


def with_parsed_cells(raw: DataFrame) -> DataFrame:
    """Add a parsed column for each of the five fields that are not plain text."""
    return raw.selectExpr(
        "*",
        *(
            f"{parse(cell)} AS {PARSED_COLUMNS[cell]}"
            for cell, parse in _PARSERS.items()
        ),
    )


def with_rule_inputs(raw: DataFrame, regions: DataFrame) -> DataFrame:
    """Add the columns :data:`RULES` needs: parsed values and ``region_id`` (null if unmatched)."""
    parsed = with_parsed_cells(raw)
    with_region = join_regions(parsed, regions, "region_name", "left")
    return with_region.selectExpr(*parsed.columns, "region_id")


def clean_sales(raw: DataFrame) -> DataFrame:
    """Parse every row and count its parse failures in ``bad_cells``. No rows are dropped.

    Missing and unparseable values become null, and ``row_id`` is renamed to ``order_item_id``.
    Columns other than the 18 source fields pass through unchanged.
    """
    error_count_sql = " + ".join(
        f"int({rule.broken})" for rule in RULES if rule.kind == "format"
    )
    text_cols = {
        cell: F.expr(cells.text_sql(cell))
        for cell in CELLS
        if cell not in PARSED_COLUMNS
    }
    parsed = with_parsed_cells(raw).withColumns(
        {**text_cols, "bad_cells": F.expr(error_count_sql)}
    )
    return typed_rows(parsed)


def validate_rows(raw: DataFrame, regions: DataFrame) -> DataFrame:
    """Add a ``verdict`` column containing 'valid' or the row's first validation failure.

    The result contains both raw and parsed columns. Use :func:`typed_rows` or :func:`raw_rows` to
    select one form. A CSV record flagged as ``malformed`` gets that as its verdict.
    """
    cases = [f"WHEN {MALFORMED} THEN '{MALFORMED}'"] if MALFORMED in raw.columns else []
    cases += [
        f"WHEN {_any_violation_sql(kind)} THEN '{verdict}'"
        for kind, verdict in VERDICT_BY_RULE_KIND.items()
    ]
    verdict = F.expr(f"CASE {' '.join(cases)} ELSE '{VALID}' END")
    return with_rule_inputs(raw, regions).withColumn("verdict", verdict).drop(MALFORMED)


def _any_violation_sql(kind: str) -> str:
    if kind == "required":
        return cells.any_missing_sql(REQUIRED_CELLS)
    return " OR ".join(rule.broken for rule in RULES if rule.kind == kind)


def typed_rows(parsed: DataFrame) -> DataFrame:
    """Replace the raw columns of a parsed or validated DataFrame with their parsed values."""
    parsed_exprs = {
        cell: f"{parsed_col} AS {cell}" for cell, parsed_col in PARSED_COLUMNS.items()
    }
    parsed_exprs["row_id"] = f"{PARSED_COLUMNS['row_id']} AS order_item_id"
    output_cols = [
        column
        for column in parsed.columns
        if column not in (*PARSED_COLUMNS.values(), "verdict")
    ]
    return parsed.selectExpr(
        *(parsed_exprs.get(column, f"`{column}`") for column in output_cols)
    )


def raw_rows(validated: DataFrame) -> DataFrame:
    """Return validated rows in quarantine format: the raw columns plus the verdict."""
    return validated.drop("region_id", *PARSED_COLUMNS.values())


def valid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that passed validation, with parsed values. Line ids are not deduplicated."""
    return typed_rows(validated.filter(f"verdict = '{VALID}'"))


def invalid_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, with raw values."""
    return raw_rows(validated.filter(f"verdict != '{VALID}'"))
