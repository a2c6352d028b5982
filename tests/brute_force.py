"""Unoptimized reference implementations of each hashing stage, used to verify the library's results."""

from __future__ import annotations

import functools
import math
import struct
import zlib
from collections import defaultdict
from collections.abc import Iterable

import numpy as np

from tests.support import read_stored_rows


def image_to_array(image: dict | None) -> np.ndarray | None:
    if image is None or None in (image["height"], image["width"], image["data"]):
        return None
    shape = image["height"], image["width"], image["nchannels"]
    if (
        min(shape[:2]) < 1
        or shape[2] not in (1, 3, 4)
        or len(image["data"]) != math.prod(shape)
    ):
        return None
    return np.frombuffer(image["data"], np.uint8).reshape(shape)


@functools.cache
def valid_pictures(data_dir: str, table: str = "pixel_images") -> dict[int, np.ndarray]:
    pictures = {
        next(iter(row.values())): image_to_array(row["image"])
        for row in read_stored_rows(data_dir, table)
    }
    return {key: picture for key, picture in pictures.items() if picture is not None}


def to_rgb(picture: np.ndarray) -> np.ndarray:
    return (
        np.repeat(picture, 3, axis=2)
        if picture.shape[2] == 1
        else picture[..., :3][..., ::-1]
    )


def luma_thousandths(picture: np.ndarray) -> np.ndarray:
    red, green, blue = to_rgb(picture).astype(np.int64).transpose(2, 0, 1)
    return 299 * red + 587 * green + 114 * blue


def _resample(
    picture: np.ndarray, y_weights: np.ndarray, x_weights: np.ndarray
) -> np.ndarray:
    resampled = np.stack(
        [
            y_weights @ picture[..., channel] @ x_weights.T
            for channel in range(picture.shape[2])
        ],
        axis=2,
    )
    return np.floor(resampled + 0.5 + 1e-9).clip(0, 255).astype(np.uint8)


def thumbnail(picture: np.ndarray, cap: int = 512) -> np.ndarray:
    longest_side = max(picture.shape[:2])

    def bicubic_weights(size: int) -> np.ndarray:
        target_size = max(1, (2 * size * cap + longest_side) // (2 * longest_side))
        t = np.abs(
            np.subtract.outer(
                np.arange(target_size) + 0.5,
                (np.arange(size) + 0.5) * target_size / size,
            )
        )
        kernel = np.select(
            [t < 1, t < 2],
            [1.5 * t**3 - 2.5 * t**2 + 1, -0.5 * t**3 + 2.5 * t**2 - 4 * t + 2],
        )
        return kernel / kernel.sum(axis=1)[:, None]

    return (
        picture
        if longest_side <= cap
        else _resample(picture, *map(bicubic_weights, picture.shape[:2]))
    )


def square_if_tall(picture: np.ndarray, side: int = 512) -> np.ndarray:
    def bilinear_weights(size: int) -> np.ndarray:
        positions = ((np.arange(side) + 0.5) * size / side - 0.5).clip(0, size - 1)
        return (1 - np.abs(np.subtract.outer(positions, np.arange(size)))).clip(0)

    return (
        picture
        if len(picture) <= side
        else _resample(picture, *map(bilinear_weights, picture.shape[:2]))
    )


def _centres(size: int) -> list[int]:
    return [(2 * i + 1) * size // 128 for i in range(64)]


def box_blur(plane: np.ndarray) -> np.ndarray:
    height, width = plane.shape
    half_y, half_x = ((math.ceil(size / 64) + 2) // 2 for size in plane.shape)
    padded = np.pad(
        np.stack([plane, np.ones(plane.shape)]),
        ((0, 0), (half_y, half_y), (half_x, half_x)),
    )
    total, area = sum(
        padded[:, y : y + height, x : x + width]
        for y in range(2 * half_y)
        for x in range(2 * half_x)
    )
    return total / area


def standard_grid(plane: np.ndarray) -> np.ndarray:
    return box_blur(plane)[np.ix_(*map(_centres, plane.shape))]


def fast_grid(plane: np.ndarray) -> np.ndarray:
    height, width = plane.shape
    padded = np.concatenate([np.zeros(3), plane.ravel(), np.zeros(2)])
    blurred = sum(padded[shift : shift + plane.size] for shift in range(6)) / 36
    return blurred.reshape(width, height)[np.ix_(_centres(width), _centres(height))]


def grid_hash(grid: np.ndarray, size: int = 16) -> str:
    dct_basis = np.array(
        [
            [math.cos(math.pi * (u + 1) * (2 * i + 1) / 128) for i in range(64)]
            for u in range(size)
        ]
    )
    coefficients = [
        round(value, 6) for value in (dct_basis @ grid @ dct_basis.T).ravel().tolist()
    ]
    median = sorted(coefficients)[(len(coefficients) + 1) // 2 - 1]
    hash_value = sum(
        2**bit_index for bit_index, value in enumerate(coefficients) if value > median
    )
    return f"{hash_value:x}".zfill(math.ceil(size * size / 4))


def standard_hash(picture: np.ndarray, size: int = 16, cap: int = 512) -> str:
    return grid_hash(
        standard_grid(luma_thousandths(thumbnail(picture, cap)) / 1000), size
    )


def fast_hash(picture: np.ndarray) -> str:
    return grid_hash(fast_grid((luma_thousandths(picture) + 500) // 1000))


def fast_file_hash(picture: np.ndarray) -> str:
    return fast_hash(square_if_tall(picture))


def _compute_cell_means(
    picture: np.ndarray, num_rows: int, num_columns: int
) -> list[list[int]]:
    def cell_slices(size: int, count: int) -> list[slice]:
        return [
            slice(
                k * size // count, max(k * size // count + 1, (k + 1) * size // count)
            )
            for k in range(count)
        ]

    luma = luma_thousandths(picture)
    y_slices = cell_slices(picture.shape[0], num_rows)
    x_slices = cell_slices(picture.shape[1], num_columns)
    return [
        [int(luma[y, x].sum()) // luma[y, x].size for x in x_slices] for y in y_slices
    ]


def bits_to_hash(bits: Iterable) -> str:
    return f"{int(''.join(str(int(bit)) for bit in bits), 2):064x}"


def hash_to_bits(hex_hash: str) -> list[int]:
    return [int(digit) for digit in f"{int(hex_hash, 16):0256b}"]


def average_hash(picture: np.ndarray) -> str:
    cell_means = sum(_compute_cell_means(picture, 16, 16), [])
    return bits_to_hash(value > sum(cell_means) / 256 for value in cell_means)


def difference_hash(picture: np.ndarray) -> str:
    return bits_to_hash(
        row[x + 1] > row[x]
        for row in _compute_cell_means(picture, 16, 17)
        for x in range(16)
    )


def to_bit_text(hex_hash: str) -> str:
    return str(np.array(hash_to_bits(hex_hash)))


def distance(hash_a: str, hash_b: str) -> int:
    return (int(hash_a, 16) ^ int(hash_b, 16)).bit_count()


def components(edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    neighbours, labels = defaultdict(set), {}
    for a, b in edges:
        neighbours[a].add(b)
        neighbours[b].add(a)
    for root in sorted(neighbours):
        stack = [root]
        while stack:
            if (node := stack.pop()) not in labels:
                labels[node] = root
                stack += neighbours[node]
    return labels


def decode_png(content: bytes) -> np.ndarray:
    """Decode a complete, non-interlaced 8-bit PNG file into a greyscale, BGR or BGRA array."""
    chunks, offset = defaultdict(bytes), 8
    while offset < len(content):
        length, chunk_type = struct.unpack_from(">I4s", content, offset)
        chunks[chunk_type] += content[offset + 8 : offset + 8 + length]
        offset += length + 12
    width, height, _, colour_type = struct.unpack_from(">IIBB", chunks[b"IHDR"])
    bytes_per_pixel = {0: 1, 2: 3, 3: 1, 6: 4}[colour_type]
    rows = [[0] * (width + 1) * bytes_per_pixel]
    for filter_type, *scanline in (
        np.frombuffer(zlib.decompress(chunks[b"IDAT"]), np.uint8)
        .reshape(height, -1)
        .tolist()
    ):
        row = [0] * bytes_per_pixel
        for x, byte in enumerate(scanline):
            left, up, up_left = row[x], rows[-1][x + bytes_per_pixel], rows[-1][x]
            predictor = (0, left, up, (left + up) // 2, left + up - up_left)[
                filter_type
            ]
            if filter_type == 4:
                predictor = min(
                    (abs(predictor - value), rank, value)
                    for rank, value in enumerate((left, up, up_left))
                )[2]
            row.append((byte + predictor) % 256)
        rows.append(row)
    samples = np.array(rows[1:], np.uint8)[:, bytes_per_pixel:].reshape(
        height, width, bytes_per_pixel
    )
    if colour_type == 3:
        samples = np.frombuffer(chunks[b"PLTE"], np.uint8).reshape(-1, 3)[
            samples[..., 0]
        ]
    return samples[..., {1: [0], 3: [2, 1, 0], 4: [2, 1, 0, 3]}[samples.shape[2]]]


def upright(picture: np.ndarray, orientation: int) -> np.ndarray:
    transposed = picture.swapaxes(0, 1)
    views = [picture[:, ::-1], picture[::-1, ::-1], picture[::-1], transposed]
    views += [transposed[:, ::-1], transposed[::-1, ::-1], transposed[::-1]]
    return np.ascontiguousarray(
        views[orientation - 2] if 2 <= orientation <= 8 else picture
    )


def split_byte_ranges(
    sizes: dict[str, int], num_ranges: int
) -> list[tuple[str, int, int]]:
    rows = []
    offset = 0
    total_bytes = sum(sizes.values())
    for name in sorted(sizes, key=str.encode):
        rows.append((name, sizes[name], num_ranges * offset // (total_bytes + 1)))
        offset += sizes[name]
    return rows
