"""Each job against its reference SQL (run by DuckDB over the same tables)."""

import pytest

from oracle import assert_matches

from cadastral.plans import activity, audits, exports, histories, lookup, partners, typed

CASES = [
    (lookup.establishment_lookup, lookup.ESTABLISHMENT_LOOKUP_SQL),
    (lookup.establishment_lookup_same_snapshot, lookup.ESTABLISHMENT_LOOKUP_SAME_SNAPSHOT_SQL),
    (lookup.parameterized_sql_lookup, lookup.ESTABLISHMENT_LOOKUP_SQL),
    (lookup.whole_month_lookup, lookup.WHOLE_MONTH_LOOKUP_SQL),
    (lookup.bulk_establishment_lookup, lookup.BULK_ESTABLISHMENT_LOOKUP_SQL),
    (lookup.company_profile, lookup.COMPANY_PROFILE_SQL),
    (lookup.company_profile_same_snapshot, lookup.COMPANY_PROFILE_SAME_SNAPSHOT_SQL),
    (lookup.lookup_fanout_report, lookup.LOOKUP_FANOUT_REPORT_SQL),
    (lookup.orphan_establishments, lookup.ORPHAN_ESTABLISHMENTS_SQL),
    (typed.company_records_typed, typed.COMPANY_RECORDS_TYPED_SQL),
    (typed.tax_elections_typed, typed.TAX_ELECTIONS_TYPED_SQL),
    (typed.establishment_records_typed, typed.ESTABLISHMENT_RECORDS_TYPED_SQL),
    (typed.partner_records_typed, typed.PARTNER_RECORDS_TYPED_SQL),
    (typed.code_tables_typed, typed.CODE_TABLES_TYPED_SQL),
    (audits.null_token_normalization, audits.NULL_TOKEN_NORMALIZATION_SQL),
    (audits.lenient_date_parse, audits.LENIENT_DATE_PARSE_SQL),
    (audits.decimal_comma_capital, audits.DECIMAL_COMMA_CAPITAL_SQL),
    (audits.duplicate_record_report, audits.DUPLICATE_RECORD_REPORT_SQL),
    (audits.snapshot_row_counts, audits.SNAPSHOT_ROW_COUNTS_SQL),
    (audits.join_match_report, audits.JOIN_MATCH_REPORT_SQL),
    (activity.company_size_decode, activity.COMPANY_SIZE_DECODE_SQL),
    (activity.registration_status_decode, activity.REGISTRATION_STATUS_DECODE_SQL),
    (activity.establishment_contact_format, activity.ESTABLISHMENT_CONTACT_FORMAT_SQL),
    (activity.head_office_branch_counts, activity.HEAD_OFFICE_BRANCH_COUNTS_SQL),
    (activity.check_digit_validation, activity.CHECK_DIGIT_VALIDATION_SQL),
    (activity.establishment_status_changes, activity.ESTABLISHMENT_STATUS_CHANGES_SQL),
    (activity.new_establishments_by_month, activity.NEW_ESTABLISHMENTS_BY_MONTH_SQL),
    (activity.establishments_by_municipality_status, activity.ESTABLISHMENTS_BY_MUNICIPALITY_STATUS_SQL),
    (activity.code_description_changes, activity.CODE_DESCRIPTION_CHANGES_SQL),
    (activity.establishment_history, activity.ESTABLISHMENT_HISTORY_SQL),
    (activity.latest_establishment_state, activity.LATEST_ESTABLISHMENT_STATE_SQL),
    (activity.company_capital_changes, activity.COMPANY_CAPITAL_CHANGES_SQL),
    (activity.secondary_activity_explode, activity.SECONDARY_ACTIVITY_EXPLODE_SQL),
    (activity.tax_regime_as_of, activity.TAX_REGIME_AS_OF_SQL),
    (activity.capital_by_size_and_legal_form, activity.CAPITAL_BY_SIZE_AND_LEGAL_FORM_SQL),
    (partners.partner_company_links, partners.PARTNER_COMPANY_LINKS_SQL),
    (histories.establishment_version_history, histories.ESTABLISHMENT_VERSION_HISTORY_SQL),
    (histories.establishment_survival_by_cohort, histories.ESTABLISHMENT_SURVIVAL_BY_COHORT_SQL),
    (histories.business_demography_series, histories.BUSINESS_DEMOGRAPHY_SERIES_SQL),
    (exports.company_dossiers, exports.COMPANY_DOSSIERS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_reference_sql(spark, data_root, job, sql, scale):
    import os

    folder = os.path.join(data_root, scale) if scale != "odd" else os.path.join(os.path.dirname(data_root), "odd")
    if not os.path.isdir(folder):
        folder = os.path.join(data_root, scale)
    assert_matches(job(spark, folder), folder, sql)


def test_approx_distinct_within_bound(spark, sf001):
    import duckdb
    import os

    got = {(r["year"], r["month"], r["uf"]): (r["companies"], r["rows"]) for r in activity.approx_distinct_companies_by_uf(spark, sf001).collect()}
    con = duckdb.connect()
    path = os.path.join(sf001, "establishment_records.parquet")
    exact = con.sql(
        f"SELECT year, month, CASE WHEN uf IN ('', 'NA', 'N/A', 'NULL', 'None', 'nan', 'null') THEN NULL ELSE uf END AS u, "
        f"count(DISTINCT CASE WHEN cnpj_basico IN ('', 'NA', 'N/A', 'NULL', 'None', 'nan', 'null') THEN NULL ELSE cnpj_basico END), count(*) "
        f"FROM read_parquet('{path}') GROUP BY ALL"
    ).fetchall()
    assert len(exact) == len(got)
    for y, m, u, n, rows in exact:
        est, r = got[(y, m, u)]
        assert r == rows and abs(est - n) <= 0.05 * max(n, 1)
