"""Tables that jobs write in between."""

import os

import pytest

from railprice.session import materialize, shared_dir, temporary_tables


def tables(spark, purpose):
    folder = os.path.join(shared_dir(spark).removeprefix("file:"), purpose)
    return len(os.listdir(folder)) if os.path.exists(folder) else 0


def test_only_kept_tables_outlive_their_block(spark):
    with temporary_tables(spark):
        between = materialize(spark.range(5), "between_steps")
        assert tables(spark, "between_steps") == 1
        result = materialize(between.where("id > 1"), "step_result", keep=True)
    assert tables(spark, "between_steps") == 0 and result.count() == 3
    with pytest.raises(ZeroDivisionError), temporary_tables(spark):
        materialize(spark.range(5), "between_steps")
        1 / 0
    materialize(spark.range(5), "between_steps")
    assert tables(spark, "between_steps") == 1
