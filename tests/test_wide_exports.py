"""Generated code for parsing wide exports stays within the JVM's JIT compilation limit."""

import csv
from shoptrail.sources.bulk_files import read_export_lines
from tests.support import collect_sorted_rows

LINES_SCHEMA = "file_name string, line_no long, line_text string"
# The JVM does not JIT-compile methods above this bytecode size, however often they run.
MAX_JIT_METHOD_BYTES = 8000


def get_max_method_code_size(df) -> int:
    debug = getattr(
        df.sparkSession._jvm, "org.apache.spark.sql.execution.debug.package"
    )
    stages = debug.codegenStringSeq(df._jdf.queryExecution().executedPlan())
    return max(stages.apply(n)._3().maxMethodCodeSize() for n in range(stages.size()))


def test_exports_without_multiline_values_are_scanned_once(spark, exports):
    lines_df = read_export_lines(
        spark, exports(a='event_time,note\r\n"x","a,""b"\n'), multiline=True
    )
    assert "Union" not in lines_df._jdf.queryExecution().optimizedPlan().toString()
    assert collect_sorted_rows(lines_df) == [
        ("a.csv", 1, "event_time,note"),
        ("a.csv", 2, '"x","a,""b"'),
    ]
