"""Load checks and audits equal their DuckDB statements on the shared tables."""

from __future__ import annotations

import pytest

from table_checks import assert_same_rows
from playmart.jobs import audits as jobs
from playmart.plans import audits as plans

CASES = [
    (jobs.table_counts, plans.TABLE_COUNTS_SQL),
    (jobs.user_key_counts, plans.USER_KEY_COUNTS_SQL),
    (jobs.song_key_counts, plans.SONG_KEY_COUNTS_SQL),
    (jobs.duplicate_key_audit, plans.DUPLICATE_KEY_AUDIT_SQL),
    (jobs.orphan_key_audit, plans.ORPHAN_KEY_AUDIT_SQL),
    (jobs.not_null_violations, plans.NOT_NULL_VIOLATIONS_SQL),
    (jobs.duplicate_event_audit, plans.DUPLICATE_EVENT_AUDIT_SQL),
    (jobs.late_event_audit, plans.LATE_EVENT_AUDIT_SQL),
    (jobs.catalog_quality_audit, plans.CATALOG_QUALITY_AUDIT_SQL),
    (jobs.artist_name_variants, plans.ARTIST_NAME_VARIANTS_SQL),
    (jobs.unmatched_plays, plans.UNMATCHED_PLAYS_SQL),
    (jobs.play_match_rate_by_day, plans.PLAY_MATCH_RATE_BY_DAY_SQL),
    (jobs.normalized_play_match, plans.NORMALIZED_PLAY_MATCH_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("which", ["sf_small", "sf_odd"])
def test_audit_matches_sql(spark, request, which, job, sql):
    source_dir = request.getfixturevalue(which)
    assert_same_rows(job(spark, source_dir), sql, source_dir)


def test_not_null_violations_found_on_odd_rows(spark, sf_odd):
    rows = {(r.table_name, r.column_name): r.n_null
            for r in jobs.not_null_violations(spark, sf_odd).collect()}
    assert rows.get(("songplays", "user_agent"), 0) > 0
    assert rows.get(("users", "user_id"), 0) > 0


def test_the_orphan_audit_builds_the_fact_once(spark, sf_small):
    from playmart.jobs import audits

    files = audits.orphan_key_audit(spark, sf_small).inputFiles()
    assert files and not any("listen_log" in file for file in files)


def test_rows_are_compared_with_repeated_ones_without_an_aggregation(spark, capsys):
    from playmart.operators.keys import anti_join_rows

    rows = spark.createDataFrame([(1, None), (1, None), (2, "b"), (2, None)], "a int, b string")
    left = anti_join_rows(rows, rows.where("a = 1"), ["a", "b"])
    assert sorted(map(str, left.collect())) == ["Row(a=2, b='b')", "Row(a=2, b=None)"]
    left.explain()
    assert "Aggregate" not in capsys.readouterr().out
