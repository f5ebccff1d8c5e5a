"""Scoring with a user-supplied ONNX model. This is the only module that requires ``onnxruntime``."""

from collections.abc import Iterator
from dataclasses import dataclass, field
from typing import NoReturn

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col

from leeway.errors import ModelError
from leeway.functions.columns import as_double, category
from leeway.spec import FeatureSpec

_TENSOR_TYPES = {
    "tensor(float)": np.float32,
    "tensor(double)": np.float64,
    "tensor(int64)": np.int64,
}


@dataclass(frozen=True)
class OnnxModel:
    """An ONNX model that takes either one tensor of all features or one named input per feature.

    It may output a label, probabilities (as maps, a matrix or one value per row), or both. Its inputs and outputs are
    validated on construction, before any task starts, and each task creates one inference session.
    """

    spec: FeatureSpec
    file: bytes = field(repr=False)

    def __post_init__(self):
        session = _open(self.file)
        _check_inputs(session, self.spec)
        dummy_batch = {
            name: np.full(3, "" if dtype == "string" else 0.0)
            for name, dtype in self.spec.types.items()
        }
        try:
            outputs = session.run(None, _build_input_feed(session, dummy_batch))
        except Exception as error:
            raise ModelError(
                f"the ONNX model cannot score rows of {self.spec.dataset}: {error}"
            ) from error
        parse_outputs(outputs, 3)

    @property
    def trees(self) -> NoReturn:
        raise ModelError("a model that is only an ONNX file cannot be explained")

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        return self.predict(df, output_col, "_label").drop("_label")

    def predict(
        self,
        df: DataFrame,
        prob_col: str = "probability",
        label_col: str = "predicted_label",
    ) -> DataFrame:
        """Add the class 1 probability, if available, and the predicted label; null if a numeric feature is missing."""
        model_bytes = self.file
        features = self.spec.features
        numeric_features = self.spec.numeric

        def onnx_prediction(
            batches: Iterator[tuple[pa.Array, ...]],
        ) -> Iterator[pa.Array]:
            session = _open(model_bytes)
            for batch in batches:
                arrays = batch if isinstance(batch, tuple) else (batch,)
                columns = {
                    name: array.to_numpy(zero_copy_only=False)
                    for name, array in zip(features, arrays)
                }
                missing_mask = np.zeros(len(arrays[0]), bool)
                for name in numeric_features:
                    missing_mask |= np.isnan(columns[name])
                probs, labels = parse_outputs(
                    session.run(None, _build_input_feed(session, columns)),
                    len(missing_mask),
                )
                yield pa.StructArray.from_arrays(
                    [
                        pa.array(probs, mask=missing_mask | np.isnan(probs)),
                        pa.array(labels, mask=missing_mask),
                    ],
                    names=["probability", "label"],
                )

        inputs = [
            as_double(name) if name in numeric_features else category(name)
            for name in features
        ]
        prediction = arrow_udf(onnx_prediction, "probability double, label int")(
            *inputs
        )
        output_cols = {
            prob_col: col("_prediction.probability"),
            label_col: col("_prediction.label"),
        }
        return (
            df.withColumn("_prediction", prediction)
            .withColumns(output_cols)
            .drop("_prediction")
        )


def score_onnx(df: DataFrame, model_bytes: bytes, spec: FeatureSpec) -> DataFrame:
    """Add the model's ``probability`` of class 1 and its ``predicted_label``; null if a numeric feature is missing."""
    return OnnxModel(spec, model_bytes).predict(df)


def parse_outputs(outputs: list, num_rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the class 1 probabilities (NaN if unavailable) and the labels, using the first output of each kind."""
    probs, labels = [], []
    for output in outputs:
        if isinstance(output, list):
            if all(
                isinstance(row, dict) and (1 in row or "1" in row) for row in output
            ):
                probs.append(np.array([row.get(1, row.get("1")) for row in output]))
        elif output.dtype.kind == "f" and output.shape in [
            (num_rows,),
            (num_rows, 1),
            (num_rows, 2),
        ]:
            probs.append(output if output.ndim == 1 else output[:, -1])
        elif output.dtype.kind in "iub" and output.shape in [
            (num_rows,),
            (num_rows, 1),
        ]:
            labels.append(output.ravel())
    if not probs and not labels:
        raise ModelError(
            "the ONNX model gives neither a label nor a probability of class 1 for each row"
        )
    probability = probs[0].astype(float) if probs else np.full(num_rows, np.nan)
    return probability, (labels[0] if labels else probability > 0.5).astype(np.int32)


def _open(model_bytes: bytes):
    try:
        import onnxruntime
    except ImportError as error:
        raise ModelError(
            "scoring an ONNX file needs the onnxruntime package"
        ) from error
    options = onnxruntime.SessionOptions()
    # Use a single thread, since Spark already runs one task per core.
    options.intra_op_num_threads = options.inter_op_num_threads = 1
    try:
        return onnxruntime.InferenceSession(
            model_bytes, options, providers=["CPUExecutionProvider"]
        )
    except Exception as error:
        raise ModelError(f"cannot load the ONNX model: {error}") from error


def _check_inputs(session, spec: FeatureSpec) -> None:
    inputs = session.get_inputs()
    if len(inputs) == 1 and inputs[0].name not in spec.types:
        if (
            spec.categorical
            or inputs[0].type not in _TENSOR_TYPES
            or inputs[0].shape[-1] != len(spec.features)
        ):
            raise ModelError(
                f"input {inputs[0].type}{inputs[0].shape} does not fit the features of {spec.dataset}"
            )
        return
    for model_input in inputs:
        compatible_features = (
            spec.categorical if model_input.type == "tensor(string)" else spec.numeric
        )
        if model_input.name not in compatible_features or model_input.type not in (
            *_TENSOR_TYPES,
            "tensor(string)",
        ):
            raise ModelError(
                f"input {model_input.name} of type {model_input.type} is not a feature of {spec.dataset}"
            )


def _build_input_feed(session, columns: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    feed = {}
    for model_input in session.get_inputs():
        tensor = (
            columns[model_input.name][:, None]
            if model_input.name in columns
            else np.column_stack(list(columns.values()))
        )
        with np.errstate(invalid="ignore", over="ignore"):
            feed[model_input.name] = tensor.astype(
                _TENSOR_TYPES.get(model_input.type, object)
            )
    return feed
