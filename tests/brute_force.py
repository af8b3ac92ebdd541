"""In-memory reference train/test split and linear regression for validating Spark results."""

import hashlib

import numpy as np
import pandas as pd


def load(data_dir: str, table_name: str) -> pd.DataFrame:
    """Read a table, replacing infinities with NaN."""
    return pd.read_parquet(f"{data_dir}/{table_name}.parquet").replace(
        [np.inf, -np.inf], np.nan
    )


def split(
    df: pd.DataFrame, key: str, seed: int = 42
) -> tuple[pd.DataFrame, pd.DataFrame]:
    """Split rows by key hash into training and test sets, each indexed by ``key``."""
    digests = (hashlib.md5(f"{seed}|{value}".encode()).hexdigest() for value in df[key])
    train_mask = np.array([int(digest[:8], 16) / 2**32 < 0.6 for digest in digests])
    return df[train_mask].set_index(key), df[~train_mask].set_index(key)


def fit(features, label, penalty: float = 0.0) -> np.ndarray:
    """Return the slopes, then the intercept, augmenting the design matrix with a ridge penalty."""
    x = np.asarray(features, float)
    y = np.asarray(label, float)
    penalty_rows = np.diag(np.sqrt(penalty * len(y) / y.std()) * x.std(axis=0))
    design_matrix = np.vstack([x - x.mean(axis=0), penalty_rows])
    slopes = np.linalg.lstsq(
        design_matrix, np.append(y - y.mean(), np.zeros(x.shape[1]))
    )[0]
    return np.append(slopes, y.mean() - x.mean(axis=0) @ slopes)


def predict(coefficients: np.ndarray, features) -> np.ndarray:
    """Compute predictions from the coefficients returned by ``fit``."""
    return np.asarray(features, float) @ coefficients[:-1] + coefficients[-1]


def r2(label, prediction) -> float:
    """Return the coefficient of determination (R-squared)."""
    label = np.asarray(label)
    prediction = np.asarray(prediction)
    return 1 - np.mean((prediction - label) ** 2) / np.var(label)
