"""Workaround for slow whole-stage codegen on wide rows."""

from pyspark.sql import Column
from pyspark.sql.functions import array, forall, lit, when


def with_codegen_barrier(column: Column) -> Column:
    """Exclude the column's projection from whole-stage codegen without changing its value.

    Spark fuses a stage into one method, and the JVM does not JIT-compile methods over 8000 bytes,
    which more than doubles the time per row. A projection containing a lambda (here, one that is
    never evaluated) is generated separately and split into many small methods.
    """
    return when(forall(array(), lambda _: lit(True)), column)
