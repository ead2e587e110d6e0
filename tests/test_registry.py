import hashlib

import pytest

from logwharf.sources.registry import RegistryTable, SchemaNotFound


@pytest.fixture
def table(spark, tmp_path):
    return RegistryTable(spark, str(tmp_path / "registry"))


def test_empty_registry_raises_schema_not_found(table):
    with pytest.raises(SchemaNotFound):
        table.snapshot().latest("test")


def test_schema_id_is_sha1_of_text_and_scoped_to_topic(table):
    schema_id = table.register("test", "first")
    registry = table.snapshot()
    assert schema_id == hashlib.sha1(b"first").hexdigest()
    assert registry.by_id("test", schema_id).text == "first"
    for topic, missing_id in [("test", "abc"), ("test", ""), ("other", schema_id)]:
        with pytest.raises(SchemaNotFound):
            registry.by_id(topic, missing_id)


def test_reregistering_schema_makes_it_latest_and_keeps_other_versions(table):
    first_id = table.register("test", "first")
    second_id = table.register("test", "second")
    assert table.snapshot().latest("test").schema_id == second_id
    assert table.register("test", "first") == first_id
    versions = {
        row.schema_text: (row.registrations, row.is_latest)
        for row in table.versions().collect()
    }
    assert versions == {"first": (2, True), "second": (1, False)}
