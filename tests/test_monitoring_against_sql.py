import pytest

from orderloom.monitoring import queries, sql
from tests.support import assert_matches_sql, rows, fetch_sql_rows

SQL_BY_QUERY = {
    queries.drift_wasserstein: sql.WASSERSTEIN_DRIFT_SQL,
    queries.drift_jensen_shannon: sql.JENSEN_SHANNON_DRIFT_SQL,
    queries.drift_ks: sql.KS_DRIFT_SQL,
    queries.drift_chi_square: sql.CHI_SQUARE_DRIFT_SQL,
    queries.drift_z_test: sql.Z_TEST_DRIFT_SQL,
    queries.drift_report: sql.DRIFT_REPORT_SQL,
    queries.drift_by_month: sql.MONTHLY_DRIFT_SQL,
    queries.classification_report: sql.CLASSIFICATION_REPORT_SQL,
}


@pytest.mark.parametrize("query", SQL_BY_QUERY, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, folder, query):
    assert_matches_sql(query(spark, folder), SQL_BY_QUERY[query], folder)


def test_approx_wasserstein_is_within_tolerance_of_exact_score(spark, folder):
    approx_rows = rows(queries.approx_drift_wasserstein(spark, folder))
    exact_rows = fetch_sql_rows(sql.WASSERSTEIN_DRIFT_SQL, folder)
    assert [row[:3] for row in approx_rows] == [row[:3] for row in exact_rows]
    for (*_, approx_score, drifted), (*_, exact_score, _) in zip(
        approx_rows, exact_rows
    ):
        if exact_score is None:
            assert (approx_score, drifted) == (None, None)
        else:
            assert approx_score == pytest.approx(
                exact_score, abs=0.008 + 0.002 * exact_score
            )
            assert drifted == (approx_score >= 0.1)
