"""Order-insensitive comparison of result tables with a float tolerance."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd


def _normalise(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for c in out.columns:
        if pd.api.types.is_datetime64_any_dtype(out[c]):
            if getattr(out[c].dt, "tz", None) is not None:
                out[c] = out[c].dt.tz_localize(None)
            out[c] = out[c].astype("datetime64[us]").astype(str)
        elif out[c].dtype == object:
            out[c] = out[c].map(lambda v: None if v is None or (isinstance(v, float) and math.isnan(v)) else str(v))
    return out


def assert_same_rows(got: pd.DataFrame, want: pd.DataFrame, rtol: float = 1e-6, atol: float = 1e-6) -> None:
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    assert len(got) == len(want), (len(got), len(want))
    a, b = _normalise(got), _normalise(want)
    cols = list(a.columns)
    num = [c for c in cols if pd.api.types.is_numeric_dtype(a[c]) and pd.api.types.is_numeric_dtype(b[c])]
    order = [c for c in cols if c not in num] + num
    a = a.sort_values(order, na_position="last").reset_index(drop=True)
    b = b.sort_values(order, na_position="last").reset_index(drop=True)
    for c in cols:
        if c in num:
            x, y = a[c].astype(float).to_numpy(), b[c].astype(float).to_numpy()
            ok = (np.isnan(x) & np.isnan(y)) | np.isclose(x, y, rtol=rtol, atol=atol)
            assert ok.all(), f"{c}: {x[~ok][:5]} vs {y[~ok][:5]}"
        else:
            assert a[c].tolist() == b[c].tolist(), f"{c} differs"
