"""What the warehouse build reports, restated in DuckDB SQL. The tests compare the two."""

from orderloom.plans.sql import MODELS_AS_CTES
from orderloom.plans.warehouse import LAYERS
from orderloom.quality.sql import build_report_sql
from orderloom.quality.suite import ALL_TESTS

MODEL_INVENTORY_SQL = f"WITH {MODELS_AS_CTES}\n" + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS model, '{layer}' AS layer, '{'table' if layer == 'mart' else 'view'}' AS kind, "
    f"count(*) AS row_count FROM {name}"
    for layer, names in LAYERS.items()
    for name in names
)

FULL_TEST_REPORT_SQL = build_report_sql(ALL_TESTS, "*")
