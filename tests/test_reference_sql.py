"""Every job with a reference statement returns the same rows as DuckDB."""

import pytest

from hopvault.plans import changes, fetch, layers, versions

from oracle import assert_same


def test_landing_matches_reference_sql_by_json_value(spark, sf01, tmp_path):
    import json

    from oracle import duckdb_rows

    got = fetch.api_to_landing(spark, sf01, lake_root=str(tmp_path))
    names, expected = duckdb_rows(sf01, fetch.API_TO_LANDING_SQL)
    assert got.columns == names

    def keyed(rows):
        return sorted((str(r[0]), r[1], r[2], r[3], json.dumps(json.loads(r[4]), sort_keys=True)) for r in rows)

    assert keyed(got.collect()) == keyed(expected)
