"""List the built-in queries and check their results against reference SQL, a brute-force model or invariants."""

import importlib
import pkgutil
from functools import cache

import logwharf.plans
from tests.support import expected, laws
from tests.support.compare import assert_same_rows, collect_rows, run_sql
from tests.support.model import ReferenceModel

_MODULES = [
    importlib.import_module(f"logwharf.plans.{m.name}")
    for m in pkgutil.iter_modules(logwharf.plans.__path__)
]

QUERIES = logwharf.plans.all_queries()
SQL = {
    name: vars(module)[name.upper()]
    for module in _MODULES
    for name in QUERIES
    if name.upper() in vars(module)
}

get_reference_model = cache(ReferenceModel)


def check_result(query_name, result, folder):
    """Assert that a query result, given as an Arrow table, is correct for the input tables in ``folder``."""
    if query_name in SQL:
        sql_result = run_sql(SQL[query_name], folder)
        assert result.column_names == sql_result.column_names
        assert_same_rows(collect_rows(result), collect_rows(sql_result))
    elif hasattr(expected, query_name):
        assert_same_rows(
            collect_rows(result),
            getattr(expected, query_name)(get_reference_model(folder)),
        )
    else:
        getattr(laws, query_name)(collect_rows(result), get_reference_model(folder))
