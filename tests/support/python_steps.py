"""Count the Python UDF operators in a physical plan. Each one needs a Python worker process per running task."""

from contextlib import contextmanager
from unittest.mock import patch

from logwharf.jobs.landing import Landing


def count_python_operators(df):
    """Count the Python operators in a DataFrame that has not itself been executed, including its cached plan."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.partition("== Initial Plan ==")[0].count("EvalPython")


@contextmanager
def python_steps_by_slice():
    """Yield a list that records the number of Python operators used to decode each slice written in the block."""
    operator_counts = []
    original_write = Landing.write

    def count_and_write(pipeline, validated_df, *args):
        operator_counts.append(count_python_operators(validated_df))
        return original_write(pipeline, validated_df, *args)

    with patch.object(Landing, "write", count_and_write):
        yield operator_counts
