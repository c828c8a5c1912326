"""PCA whitening of embeddings: project centred vectors onto their principal components and scale to unit variance.

Fitting takes two passes over the data, one for the mean and one for the scatter matrix. Each task aggregates its own
partition, and only one d x d matrix is collected, where d is the vector dimension. Vectors are never shuffled.
"""

import json
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrow_udf,
    coalesce,
    col,
    forall,
    from_json,
    lit,
    posexplode_outer,
    try_add,
    try_multiply,
    try_subtract,
    zip_with,
)
from pyspark.sql.types import IntegralType

from blockweir.files import HadoopFileSystem
from blockweir.llm.eigen import compute_eigenpairs
from blockweir.llm.words import ranges

_VECTOR_TYPE = "array<double>"
_WIDE_DECIMAL_TYPE = "decimal(38,0)"


def is_valid_vector(vector: Column | str) -> Column:
    """Return whether a vector is non-null and all its elements are finite numbers."""
    return coalesce(
        forall(vector, lambda x: F.abs(x.cast("double")) < float("inf")), lit(False)
    )


@dataclass(frozen=True)
class Centre:
    """A mean vector, stored as a count and per-dimension sums. The sums are exact for integer vectors."""

    count: int
    sums: tuple[int | float, ...]

    @classmethod
    def of(cls, vectors: DataFrame) -> "Centre":
        """Compute the centre of the `vector` column, which must contain only valid vectors."""
        is_integral = isinstance(
            vectors.schema["vector"].dataType.elementType, IntegralType
        )
        element = col("col").cast("decimal(20,0)" if is_integral else "double")
        exploded_df = vectors.select(posexplode_outer("vector"))
        totals = (
            exploded_df.groupBy("pos")
            .agg(F.count("*").alias("rows"), F.sum(element).alias("total"))
            .collect()
        )
        sums = {
            row.pos: int(row.total) if is_integral else row.total
            for row in totals
            if row.pos is not None
        }
        return cls(
            sum(row.rows for row in totals if not row.pos),
            tuple(total for _, total in sorted(sums.items())),
        )

    def offsets(self, vectors: pa.Array) -> np.ndarray:
        """Return the centred vectors as rows. The mean is subtracted in two parts to compensate for rounding error."""
        means = [Fraction(total) / self.count for total in self.sums]
        residuals = [float(mean - Fraction(float(mean))) for mean in means]
        return (
            _to_padded_matrix(vectors, len(means))
            - [float(mean) for mean in means]
            - residuals
        )

    def covariance(self, vectors: DataFrame) -> np.ndarray:
        """Compute the population covariance of `vectors`, which must be the ones this centre was computed from."""
        dim = len(self.sums)

        def compute_scatter(
            batches: Iterable[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            scatter = np.zeros((dim, dim))
            for batch in batches:
                centred = self.offsets(batch["vector"])
                scatter += centred.T @ centred
            flat_idx = np.flatnonzero(np.triu(scatter))
            yield pa.record_batch({"cell": flat_idx, "product": scatter.flat[flat_idx]})

        totals = (
            vectors.mapInArrow(compute_scatter, "cell bigint, product double")
            .groupBy("cell")
            .sum("product")
            .toArrow()
        )
        upper = np.zeros((dim, dim))
        upper.flat[totals[0].to_numpy()] = totals[1].to_numpy() / self.count
        return upper + np.triu(upper, 1).T

    def scaled_deviation(self, vector: Column | str) -> Column:
        """Return the squared distance of an integer vector from the mean, multiplied by the squared count.

        This overflows bigint at a few million rows, so it is a decimal: exact to 38 digits and null on overflow.
        """
        sums = from_json(lit(json.dumps(self.sums)), f"array<{_WIDE_DECIMAL_TYPE}>")

        def squared_deviation(element: Column, total: Column) -> Column:
            scaled = try_multiply(
                coalesce(element, lit(0)).cast(_WIDE_DECIMAL_TYPE), lit(self.count)
            )
            return try_multiply(
                try_subtract(scaled, total), try_subtract(scaled, total)
            )

        return aggregate(
            zip_with(vector, sums, squared_deviation),
            lit(0).cast(_WIDE_DECIMAL_TYPE),
            try_add,
        )


@dataclass(frozen=True)
class Whitening:
    """A fitted whitening model: the leading `components` as columns, their `variances`, and the total variance."""

    centre: Centre
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    def explained(self) -> list[float]:
        """Return the explained variance ratio of each component."""
        return [variance / self.total_variance for variance in self.variances.tolist()]

    def apply(
        self, df: DataFrame, input_col: str = "vector", output_col: str = "whitened"
    ) -> DataFrame:
        """Whiten `input_col` into `output_col`, replacing any such column and dropping rows with invalid vectors.

        Other columns pass through. Shorter vectors are zero-padded, and dimensions beyond the model's are ignored.
        """
        projection = self.components / np.sqrt(self.variances)
        return _transform_vectors(
            df,
            input_col,
            output_col,
            lambda vectors: self.centre.offsets(vectors) @ projection,
        )

    def restore(
        self, df: DataFrame, input_col: str = "whitened", output_col: str = "vector"
    ) -> DataFrame:
        """Invert `apply`, with the same row handling. Information along discarded components is lost."""
        inverse = (self.components * np.sqrt(self.variances)).T
        mean = [total / self.centre.count for total in self.centre.sums]
        return _transform_vectors(
            df,
            input_col,
            output_col,
            lambda whitened: _to_padded_matrix(whitened, len(inverse)) @ inverse + mean,
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model losslessly to a new JSON file, so the same transform can be applied to later vectors."""
        params = {
            "count": self.centre.count,
            "sums": self.centre.sums,
            "components": self.components.tolist(),
            "variances": self.variances.tolist(),
            "total_variance": self.total_variance,
        }
        fs = HadoopFileSystem(spark, path)
        fs.create_text(fs.root, json.dumps(params))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Whitening":
        """Load the model saved at `path`."""
        params = json.loads(HadoopFileSystem(spark, path).read_text(path))
        centre = Centre(params["count"], tuple(params["sums"]))
        variances = np.array(params["variances"])
        components = np.reshape(
            params["components"], (len(centre.sums), len(variances))
        )
        return cls(centre, components, variances, params["total_variance"])


def fit_whitening(
    df: DataFrame, input_col: str = "vector", components: int | None = None
) -> Whitening:
    """Fit a whitening model on all non-null vectors that contain only finite numbers. Other columns are ignored.

    Rows are not deduplicated, and shorter or empty vectors are zero-padded. At most `components` components are kept.
    Zero-variance components are dropped, so empty input, a single row or identical rows yield none. If variances tie,
    an arbitrary orthogonal basis of their eigenspace is chosen. Each component's largest entry is positive.
    """
    vectors = _select_valid_vectors(df, input_col)
    centre = Centre.of(vectors)
    covariance = centre.covariance(vectors)
    variances, eigenvectors = compute_eigenpairs(covariance)
    return Whitening(
        centre,
        eigenvectors[:, :components],
        variances[:components],
        float(np.trace(covariance)),
    )


def identity_error(df: DataFrame, input_col: str = "whitened") -> float:
    """Return the maximum absolute difference between the covariance and identity matrices, or 0 for empty input."""
    vectors = _select_valid_vectors(df, input_col)
    covariance = Centre.of(vectors).covariance(vectors)
    return float(np.abs(covariance - np.eye(len(covariance))).max(initial=0))


def _select_valid_vectors(df: DataFrame, input_col: str) -> DataFrame:
    return df.filter(is_valid_vector(input_col)).select(col(input_col).alias("vector"))


def _to_padded_matrix(vectors: pa.Array, dim: int) -> np.ndarray:
    """Convert vectors to matrix rows, truncated or zero-padded to `dim` columns."""
    lengths = pc.list_value_length(vectors).fill_null(0).to_numpy()
    matrix = np.zeros((len(vectors), lengths.max(initial=dim)))
    elements = vectors.flatten().to_numpy(zero_copy_only=False)
    matrix[np.repeat(np.arange(len(vectors)), lengths), ranges(0, lengths)] = elements
    return matrix[:, :dim]


def _transform_vectors(
    df: DataFrame,
    input_col: str,
    output_col: str,
    transform_fn: Callable[[pa.Array], np.ndarray],
) -> DataFrame:
    def transform_batch(vectors: pa.Array) -> pa.Array:
        matrix = transform_fn(vectors)
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1) * matrix.shape[1], matrix.ravel()
        )

    return df.filter(is_valid_vector(input_col)).withColumn(
        output_col,
        arrow_udf(transform_batch, _VECTOR_TYPE).asNondeterministic()(input_col),
    )
