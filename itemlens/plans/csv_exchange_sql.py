"""DuckDB reference query for the CSV export job."""

from itemlens.plans.shared_sql import NULL_MARKERS

NON_EMPTY_CELLS = f"""SELECT row_id, column_name, cell_text
FROM (UNPIVOT raw_items ON COLUMNS(* EXCLUDE (row_id)) INTO NAME column_name VALUE cell_text)
WHERE cell_text != '' AND cell_text NOT IN {NULL_MARKERS}"""
