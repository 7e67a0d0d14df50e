"""Input schema validation, persisted with the model so that incompatible data is rejected."""

from collections.abc import Sequence
from typing import Self

from pyspark.ml import PipelineModel, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from riskloom.operators.columns import column_kind, require_columns
from riskloom.schema import REQUEST_PAYLOAD


class ModelInputValidator(Transformer, DefaultParamsReadable, DefaultParamsWritable):
    """A pass-through first pipeline stage that raises on missing columns or type mismatches."""

    numbers = Param(
        Params._dummy(), "numbers", "numeric inputs", TypeConverters.toListString
    )
    texts = Param(Params._dummy(), "texts", "text inputs", TypeConverters.toListString)

    def __init__(self, numbers: Sequence[str] = (), texts: Sequence[str] = ()):
        super().__init__()
        self._set(numbers=list(numbers), texts=list(texts))

    @classmethod
    def of(cls, model: Transformer) -> Self:
        """Return a fitted pipeline's validator, or build one from the numeric ``inputCols``."""
        first_stage = model.stages[0] if isinstance(model, PipelineModel) else model
        if isinstance(first_stage, cls):
            return first_stage
        if first_stage.hasParam("inputCols") and first_stage.getOrDefault("inputCols"):
            return cls(first_stage.getOrDefault("inputCols"))
        raise ValueError(
            "The model does not say which columns it reads; train and store it again"
        )

    @property
    def kinds(self) -> dict[str, str]:
        """A mapping from each input column to 'number' or 'text'."""
        numbers = self.getOrDefault(self.numbers)
        texts = self.getOrDefault(self.texts)
        return dict.fromkeys(numbers, "number") | dict.fromkeys(texts, "text")

    def request_schema(self) -> StructType:
        """Return the required schema of a scoring request. Category codes are integers."""

        def build_field(name: str, kind: str) -> StructField:
            if kind == "number" and name in REQUEST_PAYLOAD.names:
                return REQUEST_PAYLOAD[name]
            return StructField(name, StringType() if kind == "text" else DoubleType())

        return StructType(
            [build_field(name, kind) for name, kind in self.kinds.items()]
        )

    def _transform(self, dataset: DataFrame) -> DataFrame:
        require_columns(dataset, self.kinds)
        for name, kind in self.kinds.items():
            dtype = dataset.schema[name].dataType
            if column_kind(dtype) != kind:
                raise ValueError(
                    f"The model reads {name} as {kind}, not {dtype.simpleString()}"
                )
        return dataset
