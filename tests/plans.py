"""Read a DataFrame's formatted physical plan as text, for assertions about the chosen strategy."""

from __future__ import annotations

import contextlib
import io

from pyspark.sql import DataFrame


def explain_text(df: DataFrame) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()
