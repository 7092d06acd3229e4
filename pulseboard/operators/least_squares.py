"""Least squares with an intercept, for a characteristic with any number of levels.

The characteristic with the most levels gets no columns of its own in the system that is
solved. Its levels are absorbed: taking each level's means out of the data leaves the same
coefficients for all other terms, and the level's own coefficient follows from its means.
Those means are a Spark table with one row per level, and so are the level coefficients and
their standard errors. Only the products of the other terms (numeric columns and the
indicators of smaller characteristics) reach the driver, a matrix whose size is checked.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pulseboard.session import shared_dir

# Terms beside the absorbed characteristic. Their matrix takes 8 * MAX_TERMS ** 2 bytes, 32 MB at most.
MAX_TERMS = 2000


def design_terms(numeric, levels: dict[str, list[str]]) -> list[tuple[str, str, F.Column]]:
    """(term, characteristic, expression) for numeric columns and indicators of every level
    except the alphabetically first of each category."""
    terms = [(c, c, F.col(c).cast("double")) for c in numeric]
    for c, lv in levels.items():
        for level in lv[1:]:
            terms.append((f"{c}={level}", c, F.when(F.col(c) == F.lit(level), 1.0).otherwise(0.0)))
    return terms


def cross_products(df: DataFrame) -> np.ndarray:
    """X'X of all columns. Each task multiplies its own rows; Spark sums the tasks' products."""
    names = df.columns
    upper = np.triu_indices(len(names))

    def products(batches):
        import pandas as pd

        total = np.zeros((len(names), len(names)))
        for rows in batches:
            x = rows.to_numpy(dtype=float)
            total += x.T @ x
        yield pd.DataFrame({"i": upper[0].astype("int32"), "j": upper[1].astype("int32"), "s": total[upper]})

    out = np.zeros((len(names), len(names)))
    for i, j, s in df.mapInPandas(products, "i int, j int, s double").groupBy("i", "j").agg(F.sum("s")).collect():
        out[i, j] = out[j, i] = s
    return out


class LeastSquares:
    """The model of ``target`` on ``numeric`` and ``categorical`` columns of ``rows`` (no NULLs in them).

    ``solvable`` is False if the design lacks full column rank or has as many terms as rows.
    More than MAX_TERMS terms beside the absorbed characteristic are an error.
    """

    def __init__(self, rows: DataFrame, target: str, numeric: Sequence[str], categorical: Sequence[str]):
        shared_dir(rows.sparkSession)
        self.absorbed, others = self._split_levels(rows, len(numeric), categorical)
        terms = design_terms(numeric, others)
        self.names, self.owners = [t for t, _, _ in terms], [owner for _, owner, _ in terms]
        columns = {f"z{i}": e for i, (_, _, e) in enumerate(terms)} | {"y": F.col(target).cast("double")}
        level = F.col(self.absorbed) if self.absorbed else F.lit("")
        # One row per level, read three times below.
        self.levels = rows.groupBy(level.alias("level")).agg(
            F.count(F.lit(1)).alias("n"), *[F.avg(e).alias(c) for c, e in columns.items()]).checkpoint()
        size = self.levels.agg(F.count(F.lit(1)), F.sum("n"), F.min("level"),
                               *[F.sum(F.col("n") * F.col(c)) / F.sum("n") for c in columns]).first()
        self.n_levels, self.n, self.first_level = size[0], size[1] or 0, size[2]
        self.n_terms = self.n_levels + len(terms)
        self.solvable = self.n > self.n_terms
        if not self.solvable:
            return
        self.means = np.array(size[3:], dtype=float)
        centre = dict(zip(columns, self.means.tolist()))
        self.total = cross_products(rows.select(*[(e - centre[c]).alias(c) for c, e in columns.items()]))
        between = cross_products(self.levels.select(
            *[(F.sqrt("n") * (F.col(c) - centre[c])).alias(c) for c in columns]))
        self.within = self.total - between
        spread = np.diag(self.total)[:-1]
        self.solvable = bool(np.all(spread > 0))
        if self.solvable and terms:
            self.scale = np.sqrt(spread)
            scaled = self.within[:-1, :-1] / np.outer(self.scale, self.scale)
            self.solvable = bool(np.linalg.matrix_rank(scaled, tol=1e-10, hermitian=True) == len(terms))

    @staticmethod
    def _split_levels(rows, n_numeric, categorical) -> tuple[str | None, dict[str, list[str]]]:
        """The characteristic with the most levels, and the sorted levels of all others."""
        if not categorical:
            return None, {}
        stated = F.array(*[F.struct(F.lit(c).alias("owner"), F.col(c).alias("level")) for c in categorical])
        levels = rows.select(F.explode(stated).alias("s")).select("s.*").distinct().checkpoint()
        counts = {owner: n for owner, n in levels.groupBy("owner").count().collect()}
        absorbed = max(categorical, key=lambda c: counts.get(c, 0))
        others = {c: [] for c in categorical if c != absorbed}
        wanted = n_numeric + sum(counts.get(c, 0) for c in others)
        if wanted > MAX_TERMS:
            raise ValueError(f"{wanted} terms beside the levels of {absorbed}, at most {MAX_TERMS} can be solved: "
                             "group the rare levels of the other characteristics first")
        for owner, level in levels.where(F.col("owner") != absorbed).orderBy("owner", "level").collect():
            others[owner].append(level)
        return absorbed, others

    @property
    def total_squares(self) -> float:
        """Squared distances of the target from its mean."""
        return float(self.total[-1, -1])

    def residual_squares(self, without: str | None = None) -> float:
        """Squared residuals of the model, or of the model without one characteristic."""
        products = self.total if without is not None and without == self.absorbed else self.within
        keep = [i for i, owner in enumerate(self.owners) if owner != without]
        left = float(products[-1, -1])
        if keep:
            scale = self.scale[keep]
            a = products[np.ix_(keep, keep)] / np.outer(scale, scale)
            b = products[keep, -1] / scale
            left -= float(b @ np.linalg.solve(a, b))
        return max(left, 0.0)

    def parameters(self, characteristic: str) -> int:
        """How many terms the characteristic has in the model."""
        return self.n_levels - 1 if characteristic == self.absorbed else self.owners.count(characteristic)

    def coefficients(self) -> DataFrame:
        """(term, estimate, std_error) of the intercept, all terms and all levels but the first."""
        spark, k = self.levels.sparkSession, len(self.names)
        variance = self.residual_squares() / (self.n - self.n_terms)
        beta, root = np.zeros(k), np.zeros((k, k))
        if k:
            scaled = self.within[:-1, :-1] / np.outer(self.scale, self.scale)
            beta = np.linalg.solve(scaled, self.within[:-1, -1] / self.scale) / self.scale
            # root @ root.T is the inverse of the matrix of products.
            root = np.linalg.inv(np.linalg.cholesky(scaled)).T / self.scale[:, None]
        first = self.levels.where(F.col("level") == self.first_level).first()
        first_n, first_z, first_y = first["n"], np.array(first[2:-1], dtype=float), first["y"]
        intercept = first_y - first_z @ beta
        error = np.sqrt(variance * (1 / first_n + ((first_z @ root) ** 2).sum()))
        known = [("intercept", float(intercept), float(error))]
        errors = np.sqrt(variance * (root ** 2).sum(axis=1))
        known += [(name, float(b), float(e)) for name, b, e in zip(self.names, beta, errors)]
        schema = "term string, estimate double, std_error double"
        out = spark.createDataFrame(known, schema)
        if self.n_levels < 2:
            return out
        absorbed = self.absorbed

        def level_coefficients(batches):
            import pandas as pd

            for rows in batches:
                z = rows.iloc[:, 2:-1].to_numpy(dtype=float) - first_z
                spread = 1 / rows["n"] + 1 / first_n + ((z @ root) ** 2).sum(axis=1)
                yield pd.DataFrame({"term": absorbed + "=" + rows["level"], "estimate": rows["y"] - first_y - z @ beta,
                                    "std_error": np.sqrt(variance * spread)})

        others = self.levels.where(F.col("level") != self.first_level)
        return out.unionByName(others.mapInPandas(level_coefficients, schema))
