"""The whole contact job: the exported CSV reads back equal to the
engineered table, and its columns agree with the single-purpose jobs."""

from __future__ import annotations

from featurekit.plans import contacts


def _rows(df, cols):
    return sorted((tuple(r) for r in df.select(*[f"`{c}`" for c in cols]).collect()), key=repr)


def test_engineered_contacts_round_trip(spark, odd_tables):
    exported = contacts.engineer_contact_features(spark, odd_tables)
    built = contacts.engineered_contacts(contacts.contacts(spark, odd_tables))
    assert exported.columns == built.columns
    assert "job" not in exported.columns and "contact_cellular" in exported.columns
    assert _rows(exported, exported.columns) == _rows(built, built.columns)


def test_engineered_columns_match_single_jobs(spark, odd_tables):
    built = contacts.engineered_contacts(contacts.contacts(spark, odd_tables))
    flags = contacts.encode_yes_no_flags(spark, odd_tables)
    assert _rows(built, flags.columns) == _rows(flags, flags.columns)
    combos = contacts.label_encode_education_job(spark, odd_tables)
    assert _rows(built, combos.columns) == _rows(combos, combos.columns)
    weekday = contacts.contact_weekday(spark, odd_tables)
    assert _rows(built, weekday.columns) == _rows(weekday, weekday.columns)
