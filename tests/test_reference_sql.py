"""Every query with a reference SQL statement returns the same rows as DuckDB does with it."""

import pytest

from tests.compare import assert_same_rows, duck
from tests.registry import QUERIES, REFERENCE_SQL

NAMES = sorted(set(REFERENCE_SQL) & set(QUERIES))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", NAMES)
def test_matches_reference_sql(spark, data_root, name, tables):
    folder = f"{data_root}/{tables}"
    result = QUERIES[name](spark, folder)
    cols, expected = duck(folder, REFERENCE_SQL[name])
    assert [c.lower() for c in result.columns] == [c.lower() for c in cols]
    assert_same_rows([tuple(r) for r in result.collect()], expected)
