"""Wrappers that apply Spark ML vector transformers to ``array<double>`` columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Estimator, PipelineModel, Transformer
from pyspark.ml.feature import (
    DCT,
    PCA,
    PolynomialExpansion,
    SQLTransformer,
    VectorAssembler,
    VectorSizeHint,
    VectorSlicer,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from deskmill.functions.columns import ColumnOrName, as_column


def expand_polynomial(
    df: DataFrame, vector: ColumnOrName, output_col: str, degree: int = 3
) -> DataFrame:
    """Add the polynomial expansion of the vector up to ``degree``, excluding the constant term."""
    return _apply_stage(PolynomialExpansion(degree=degree), df, vector, output_col)


def apply_dct(
    df: DataFrame, vector: ColumnOrName, output_col: str, inverse: bool = False
) -> DataFrame:
    """Add the orthonormal discrete cosine transform (DCT-II), or its inverse."""
    return _apply_stage(DCT(inverse=inverse), df, vector, output_col)


def apply_pca(
    df: DataFrame, vector: ColumnOrName, output_col: str, k: int = 3
) -> DataFrame:
    """Fit PCA and add the projection onto the top ``k`` principal components. Component signs are arbitrary."""
    return _apply_stage(PCA(k=k), df, vector, output_col)


def build_assembly_pipeline(
    statement: str,
    columns: Sequence[str],
    vector_sizes: Mapping[str, int],
    slice_indices: Sequence[int] = (),
    slice_names: Sequence[str] = (),
) -> PipelineModel:
    """Build a pipeline that runs SQL on ``__THIS__``, combines columns into ``assembled`` and extracts ``sliced``.

    Slots selected by index come before those selected by name. Because the vector sizes are declared
    up front, the pipeline needs no fitting and also supports streaming DataFrames.
    """
    return PipelineModel(
        [
            SQLTransformer(statement=statement),
            *(
                VectorSizeHint(inputCol=name, size=size)
                for name, size in vector_sizes.items()
            ),
            VectorAssembler(inputCols=list(columns), outputCol="assembled"),
            VectorSlicer(
                inputCol="assembled",
                outputCol="sliced",
                indices=list(slice_indices),
                names=list(slice_names),
            ),
        ]
    )


def _apply_stage(
    stage: Estimator | Transformer, df: DataFrame, vector: ColumnOrName, output_col: str
) -> DataFrame:
    stage.setParams(inputCol="_input", outputCol="_output")
    vector_df = df.withColumn("_input", array_to_vector(as_column(vector)))
    transformer = stage.fit(vector_df) if isinstance(stage, Estimator) else stage
    return (
        transformer.transform(vector_df)
        .withColumn(output_col, vector_to_array(F.col("_output")))
        .drop("_input", "_output")
    )
