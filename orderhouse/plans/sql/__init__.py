"""Reference SQL (DuckDB dialect) stating what the reports return.

``cleaned_lines.sql`` holds common table expressions that rebuild the
cleaned lines, the product catalogue and the fact from the raw tables; a
report's own file holds only its final SELECT.  Tests run both and compare
them with the Spark jobs.
"""

from importlib import resources

PRELUDE = "cleaned_lines"

# Variants of the prelude's inputs, chosen by a first line "-- variant: NAME".
_UNCOMMITTED = """    FROM order_messages m
    WHERE m.topic = 'order-lines' AND NOT EXISTS (
        SELECT 1 FROM consumer_offsets c
        WHERE c.group_id = 'lake-bronze-loader' AND c.topic = m.topic
          AND c."partition" = m."partition" AND m."offset" < c.committed_offset
    )
"""
_CSV_FIELDS = (
    "line_id, order_id, sku, quantity, order_date, order_time, unit_price, total_price, "
    "size, category, ingredients, product_name"
)
_WITH_CSV = f"""    SELECT * FROM ingested
    UNION ALL
    SELECT {_CSV_FIELDS}, TIMESTAMPTZ '2026-01-01 00:00:00+00' AS ingest_time
    FROM backfill_rows
    WHERE NOT coalesce(line_id = 'line_id' AND order_id = 'order_id' AND sku = 'sku' AND quantity = 'quantity'
              AND order_date = 'order_date' AND order_time = 'order_time' AND unit_price = 'unit_price'
              AND total_price = 'total_price' AND size = 'size' AND category = 'category'
              AND ingredients = 'ingredients' AND product_name = 'product_name', false)
      AND TRY_CAST(trunc(TRY_CAST(trim(order_id) AS DECIMAL(38, 18))) AS BIGINT) IS NOT NULL
      AND TRY_CAST(trunc(TRY_CAST(trim(line_id) AS DECIMAL(38, 18))) AS BIGINT) IS NOT NULL
"""
VARIANTS = {
    # Only topic records past the bronze loader's committed positions.
    "uncommitted": ("    FROM order_messages\n", _UNCOMMITTED),
    # The CSV export's passing rows join the bronze rows.
    "with_csv": ("    SELECT * FROM ingested\n", _WITH_CSV),
}


def sql_text(name: str) -> str:
    return resources.files(__name__).joinpath(f"{name}.sql").read_text()


def reference_sql(name: str) -> str:
    """Standalone SQL for report ``name``: the shared prelude plus its SELECT."""
    body = sql_text(name)
    prelude = sql_text(PRELUDE)
    first = body.splitlines()[0] if body else ""
    if first.startswith("-- variant:"):
        old, new = VARIANTS[first.split(":", 1)[1].strip()]
        if prelude.count(old) != 1:
            raise ValueError(f"variant does not apply to the prelude: {old!r}")
        prelude = prelude.replace(old, new)
        body = body.split("\n", 1)[1]
    if body.lstrip().upper().startswith("WITH"):
        raise ValueError("a report body extends the prelude and must not start with WITH")
    return prelude + "\n" + body


def available() -> list:
    return sorted(
        p.name[:-4]
        for p in resources.files(__name__).iterdir()
        if p.name.endswith(".sql") and p.name[:-4] != PRELUDE
    )
