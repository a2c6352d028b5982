"""Arrow batches as NumPy values and back, and the one place where Arrow UDFs are made from them."""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial
from typing import Any, NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf
from pyspark.sql.pandas.types import from_arrow_type
from pyspark.sql.types import DataType

from pixelkin.runtime import configure_python_workers

IMAGE_TYPE = (
    "struct<origin:string,height:int,width:int,nchannels:int,mode:int,data:binary>"
)
PLANE_TYPE = "struct<height:int,width:int,luma:array<double>>"

# The mode codes of Spark's image type, by channel count.
IMAGE_MODES = {1: 0, 3: 16, 4: 24}


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], size: int
) -> Iterator[pa.Table]:
    """Consecutive batches, gathered until they have ``size`` rows."""
    held, rows = [], 0
    for batch in batches:
        held.append(batch)
        rows += len(batch)
        if rows >= size:
            yield pa.Table.from_batches(held)
            held, rows = [], 0
    if rows:
        yield pa.Table.from_batches(held)


def _get_struct_fields(structs: pa.StructArray, *names: str) -> list[pa.Array]:
    fields = {
        field.name.lower(): values
        for field, values in zip(structs.type, structs.flatten())
    }
    return [fields[name] for name in names]


def _iter_byte_views(data: pa.Array) -> Iterator[np.ndarray]:
    """Each binary value as a view into the batch, not a copy. A null has no bytes."""
    data = data.cast(pa.large_binary())
    _, offsets, content = data.buffers()
    starts = np.frombuffer(offsets, np.int64)[data.offset :]
    content = np.frombuffer(content or b"", np.uint8)
    for start, length in zip(
        starts.tolist(), pc.binary_length(data).fill_null(0).to_pylist()
    ):
        yield content[start : start + length]


def pictures(images: pa.StructArray) -> Iterator[np.ndarray | None]:
    """Each image as a ``height x width x channels`` array, or None if it is not valid."""
    *sizes, data = _get_struct_fields(images, "height", "width", "nchannels", "data")
    for height, width, channels, pixels in zip(
        *(size.fill_null(0).to_pylist() for size in sizes), _iter_byte_views(data)
    ):
        valid = (
            min(height, width) >= 1
            and channels in IMAGE_MODES
            and len(pixels) == height * width * channels
        )
        yield pixels.reshape(height, width, channels) if valid else None


def oriented_pictures(
    structs: pa.StructArray,
) -> Iterator[tuple[np.ndarray, int | None] | None]:
    """As :func:`pictures`, each with the ``orientation`` that its image has as a further field."""
    (orientations,) = _get_struct_fields(structs, "orientation")
    for picture, orientation in zip(pictures(structs), orientations.to_pylist()):
        yield None if picture is None else (picture, orientation)


def planes(structs: pa.StructArray) -> Iterator[np.ndarray | None]:
    """Each plane as a ``height x width`` array of doubles, or None if it is not valid."""
    *sizes, lists = _get_struct_fields(structs, "height", "width", "luma")
    for height, width, luma in zip(
        *(size.fill_null(0).to_pylist() for size in sizes), lists
    ):
        values = luma.values.to_numpy(zero_copy_only=False) if luma.is_valid else ()
        valid = (
            min(height, width) >= 1
            and len(values) == height * width
            and 0 <= values.min() <= values.max() <= 255
        )
        yield values.astype(np.float64).reshape(height, width) if valid else None


def hashes_to_byte_matrix(hashes: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Unhexed 256-bit hashes, none of them null, as an ``n x 32`` byte matrix."""
    return np.frombuffer(b"".join(hashes.to_pylist()), np.uint8).reshape(-1, 32)


def _map_to_arrow(
    values: Sequence, pick: Callable, arrow_type: pa.DataType
) -> pa.Array:
    return pa.array(
        [None if value is None else pick(value) for value in values], arrow_type
    )


def _pack_structs_with_size(
    arrays: Sequence[np.ndarray | None], leading: dict, trailing: dict
) -> pa.StructArray:
    height = _map_to_arrow(arrays, lambda array: array.shape[0], pa.int32())
    width = _map_to_arrow(arrays, lambda array: array.shape[1], pa.int32())
    fields = {**leading, "height": height, "width": width, **trailing}
    return pa.StructArray.from_arrays(
        list(fields.values()), list(fields), mask=height.is_null()
    )


def _pack_binary(arrays: Sequence[np.ndarray | None]) -> pa.Array:
    return _map_to_arrow(
        arrays, lambda array: np.ascontiguousarray(array).tobytes(), pa.binary()
    )


def _doubles(arrays: Sequence[np.ndarray | None]) -> pa.Array:
    return _map_to_arrow(arrays, np.ravel, pa.list_(pa.float64()))


def _images(arrays: Sequence[np.ndarray | None]) -> pa.Array:
    layout = {
        "nchannels": _map_to_arrow(arrays, lambda array: array.shape[2], pa.int32()),
        "mode": _map_to_arrow(
            arrays, lambda array: IMAGE_MODES[array.shape[2]], pa.int32()
        ),
        "data": _pack_binary(arrays),
    }
    return _pack_structs_with_size(
        arrays, {"origin": pa.nulls(len(arrays), pa.string())}, layout
    )


class Output(NamedTuple):
    """A Spark type and the way to pack a batch of Python results into it."""

    spark_type: DataType | str
    pack: Callable[[Sequence], pa.Array]


def make_udf_output(arrow_type: pa.DataType) -> Output:
    return Output(from_arrow_type(arrow_type), partial(pa.array, type=arrow_type))


IMAGE_OUTPUT = Output(IMAGE_TYPE, _images)
RGB_OUTPUT = Output(
    "struct<height:int,width:int,rgb:binary>",
    lambda rows: _pack_structs_with_size(rows, {}, {"rgb": _pack_binary(rows)}),
)
PLANE_OUTPUT = Output(
    PLANE_TYPE, lambda rows: _pack_structs_with_size(rows, {}, {"luma": _doubles(rows)})
)
DOUBLE_ARRAY_OUTPUT = Output("array<double>", _doubles)
DOUBLE_OUTPUT = make_udf_output(pa.float64())
STRING_OUTPUT = make_udf_output(pa.string())
STRING_ARRAY_OUTPUT = make_udf_output(pa.list_(pa.string()))


def map_values(
    name: str,
    column: Column | str,
    unpack: Callable[[pa.Array], Iterator[np.ndarray | None]],
    compute: Callable[[np.ndarray], Any],
    output: Output,
) -> Column:
    """Apply ``compute`` to each valid value of a column; the others give null.

    These are scalar Arrow UDFs, so filters and column pruning pass through them, and Spark runs
    nested calls in one Python pass without moving the intermediate pixels back to the JVM.
    """

    def run(batch: pa.Array) -> pa.Array:
        return output.pack(
            [None if value is None else compute(value) for value in unpack(batch)]
        )

    run.__name__ = name
    configure_python_workers(SparkSession.active())
    return arrow_udf(run, output.spark_type)(column)
