"""Fixtures for a small dataset with a hot key, a null key, a single-row group, ties and consecutive nulls."""

import numpy as np
import pandas as pd
import pytest


@pytest.fixture(scope="session")
def sample() -> pd.DataFrame:
    rng = np.random.default_rng(7)
    num_rows = 150
    sample_pdf = pd.DataFrame(
        {
            "id": np.arange(num_rows),
            "g": [
                *rng.choice(
                    np.array(["hot", "warm", "cool", None]),
                    num_rows - 1,
                    p=[0.65, 0.15, 0.05, 0.15],
                ),
                "lone",
            ],
            "kind": rng.choice(["a", "b", "c"], num_rows),
            "ts": pd.Timestamp("2023-03-01")
            + pd.to_timedelta(rng.integers(0, 90, num_rows) * 12, "h"),
            "x": np.where(
                rng.random(num_rows) < 0.3, np.nan, rng.integers(-5, 15, num_rows)
            ),
            "y": rng.lognormal(1, 0.7, num_rows).round(3),
        }
    )
    return sample_pdf.sort_values(["ts", "id"])


@pytest.fixture
def df(frame, settings, sample):
    """Return the sample as a Spark DataFrame, with a block size small enough to split large groups into many blocks."""
    settings({"spark.millwright.minBlockRows": 2})
    return frame(
        "id long, g string, kind string, ts timestamp_ntz, x double, y double",
        sample.sort_index().itertuples(index=False),
    )


@pytest.fixture
def groups(sample):
    return sample.groupby("g", dropna=False)
