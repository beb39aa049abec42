"""DuckDB reference queries over the full tables, giving the expected item stream outputs once all input is processed."""

from itemlens.plans.shared_sql import CURRENT_ITEMS, term_ctes
from itemlens.plans.text_sql import prepared_text_ctes

TEXTS_OF_ALL_COLUMNS = f"""WITH {prepared_text_ctes(column_is_used="true")}
SELECT row_id, texto_normalizado, lemmas, stems FROM prepared"""

CURRENT_VOCABULARY = f"""WITH {CURRENT_ITEMS}, {term_ctes("SELECT item_id, lemmas FROM current_items")}
SELECT term, df, idf FROM vocabulary"""
