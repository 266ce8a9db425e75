"""Multi-band integer GeoTIFF rasters as a pixel table, decoded on executors.

``spark.read.format("geotiff")`` (after ``register(spark)``) reads every ``.tif`` file
below a folder. Each file is split into runs of strips (or tiles) of about
``bytesPerPartition`` compressed bytes, and every run is one input partition, so a single
large raster spreads over many tasks. No task holds more than its own run.

Output rows: ``x`` and ``y`` (longitude and latitude of the pixel centre, from the
GeoTIFF tie point and pixel scale), ``vintage`` (taken from the file name, see
``vintagePattern``) and ``bands`` (one integer per band, null where the value equals the
file's no-data value). Pixels with no data in any band are skipped.

Supported: chunky (pixel-interleaved) or planar layout, 8/16/32-bit signed or unsigned
integers, no compression or Deflate, with or without horizontal differencing, strips or
tiles, little- or big-endian files. Files must sit on storage that executors open as
local paths (a mounted shared file system).
"""

from __future__ import annotations

import glob
import os
import re
import struct
import zlib
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql.datasource import DataSource, DataSourceReader, InputPartition

# TIFF tags read by the decoder (baseline TIFF 6.0 and GeoTIFF numbers).
IMAGE_WIDTH, IMAGE_LENGTH, BITS_PER_SAMPLE, COMPRESSION = 256, 257, 258, 259
STRIP_OFFSETS, SAMPLES_PER_PIXEL, ROWS_PER_STRIP, STRIP_BYTE_COUNTS = 273, 277, 278, 279
PLANAR_CONFIGURATION, PREDICTOR = 284, 317
TILE_WIDTH, TILE_LENGTH, TILE_OFFSETS, TILE_BYTE_COUNTS = 322, 323, 324, 325
EXTRA_SAMPLES, SAMPLE_FORMAT = 338, 339
MODEL_PIXEL_SCALE, MODEL_TIEPOINT, GDAL_NODATA = 33550, 33922, 42113

# Byte size and struct code of each TIFF field type.
FIELD_TYPES = {1: (1, "B"), 2: (1, "s"), 3: (2, "H"), 4: (4, "I"), 5: (8, "II"),
               6: (1, "b"), 7: (1, "B"), 8: (2, "h"), 9: (4, "i"), 10: (8, "ii"),
               11: (4, "f"), 12: (8, "d"), 16: (8, "Q"), 17: (8, "q")}

# Compression codes: none, Deflate (Adobe), Deflate (old code).
NO_COMPRESSION, DEFLATE, DEFLATE_OLD = 1, 8, 32946

SCHEMA = "x double, y double, vintage int, bands array<int>"


@dataclass
class Layout:
    """What a task needs to decode its blocks of one file."""
    path: str
    endian: str
    width: int
    height: int
    bands: int
    dtype: str
    compression: int
    predictor: int
    planar: int
    block_w: int
    block_h: int
    offsets: list[int]
    counts: list[int]
    origin_x: float
    origin_y: float
    scale_x: float
    scale_y: float
    nodata: int | None
    vintage: int | None
    # Whether the last band says of each pixel if it is there (not 0) or only fills the image.
    has_alpha: bool = False


def _read_ifd(f, endian: str) -> dict[int, tuple]:
    f.seek(4)
    (first,) = struct.unpack(endian + "I", f.read(4))
    f.seek(first)
    (n,) = struct.unpack(endian + "H", f.read(2))
    tags = {}
    for _ in range(n):
        tag, typ, count, raw = struct.unpack(endian + "HHI4s", f.read(12))
        size, code = FIELD_TYPES[typ]
        total = size * count
        if total <= 4:
            data = raw[:total]
        else:
            (offset,) = struct.unpack(endian + "I", raw)
            here = f.tell()
            f.seek(offset)
            data = f.read(total)
            f.seek(here)
        if typ == 2:
            tags[tag] = (data.rstrip(b"\0").decode("ascii", "replace"),)
        else:
            tags[tag] = struct.unpack(endian + code * count, data)
    return tags


def read_layout(path: str, vintage_pattern: str = r"(\d{4})") -> Layout:
    """Parse the header of one GeoTIFF (only the first image is read)."""
    with open(path, "rb") as f:
        order = f.read(2)
        endian = {b"II": "<", b"MM": ">"}[order]
        (magic,) = struct.unpack(endian + "H", f.read(2))
        if magic != 42:
            raise ValueError(f"{path}: not a classic TIFF file")
        tags = _read_ifd(f, endian)
    bits = tags[BITS_PER_SAMPLE][0]
    signed = tags.get(SAMPLE_FORMAT, (1,))[0] == 2
    dtype = {8: "i1", 16: "i2", 32: "i4"}[bits] if signed else {8: "u1", 16: "u2",
                                                                 32: "u4"}[bits]
    width, height = tags[IMAGE_WIDTH][0], tags[IMAGE_LENGTH][0]
    if TILE_OFFSETS in tags:
        block_w, block_h = tags[TILE_WIDTH][0], tags[TILE_LENGTH][0]
        offsets, counts = tags[TILE_OFFSETS], tags[TILE_BYTE_COUNTS]
    else:
        block_w, block_h = width, tags.get(ROWS_PER_STRIP, (height,))[0]
        offsets, counts = tags[STRIP_OFFSETS], tags[STRIP_BYTE_COUNTS]
    scale = tags.get(MODEL_PIXEL_SCALE, (1.0, 1.0, 0.0))
    tie = tags.get(MODEL_TIEPOINT, (0.0, 0.0, 0.0, 0.0, 0.0, 0.0))
    nodata_text = tags.get(GDAL_NODATA, (None,))[0]
    nodata = int(float(nodata_text)) if nodata_text not in (None, "", "nan") else None
    found = re.search(vintage_pattern, os.path.basename(path)) if vintage_pattern else None
    return Layout(
        path=path, endian=endian, width=width, height=height,
        bands=tags.get(SAMPLES_PER_PIXEL, (1,))[0], dtype=dtype,
        compression=tags.get(COMPRESSION, (NO_COMPRESSION,))[0],
        predictor=tags.get(PREDICTOR, (1,))[0],
        planar=tags.get(PLANAR_CONFIGURATION, (1,))[0],
        block_w=block_w, block_h=block_h, offsets=list(offsets), counts=list(counts),
        origin_x=tie[3] - tie[0] * scale[0], origin_y=tie[4] + tie[1] * scale[1],
        scale_x=scale[0], scale_y=scale[1], nodata=nodata,
        vintage=int(found.group(1)) if found else None,
        has_alpha=tags.get(EXTRA_SAMPLES, (0,))[-1] in (1, 2))


def _decode_block(layout: Layout, raw: bytes, samples: int) -> np.ndarray:
    """One strip or tile -> array (block_h, block_w, samples)."""
    if layout.compression in (DEFLATE, DEFLATE_OLD):
        raw = zlib.decompress(raw)
    elif layout.compression != NO_COMPRESSION:
        raise ValueError(f"{layout.path}: compression {layout.compression} not supported")
    dt = np.dtype(layout.dtype).newbyteorder(layout.endian)
    values = np.frombuffer(raw, dtype=dt)
    per_row = layout.block_w * samples
    rows = len(values) // per_row
    block = values[:rows * per_row].reshape(rows, layout.block_w, samples)
    if layout.predictor == 2:
        block = np.cumsum(block, axis=1, dtype=dt)
    return block.astype(np.int64)


def _block_grid(layout: Layout) -> tuple[int, int]:
    across = -(-layout.width // layout.block_w)
    down = -(-layout.height // layout.block_h)
    return across, down


def _blocks_pixels(layout: Layout, f, block: int) -> tuple[int, int, np.ndarray]:
    """Decode block ``block`` (all bands) -> (first row, first column, values)."""
    across, down = _block_grid(layout)
    per_plane = across * down
    if layout.planar == 2:
        planes = []
        for b in range(layout.bands):
            i = b * per_plane + block
            f.seek(layout.offsets[i])
            planes.append(_decode_block(layout, f.read(layout.counts[i]), 1)[:, :, 0])
        values = np.stack(planes, axis=2)
    else:
        f.seek(layout.offsets[block])
        values = _decode_block(layout, f.read(layout.counts[block]), layout.bands)
    return (block // across) * layout.block_h, (block % across) * layout.block_w, values


def decode_blocks(layout: Layout, blocks: list[int]) -> pa.RecordBatch:
    """Pixel rows of the given blocks as one Arrow batch."""
    xs, ys, lists = [], [], []
    with open(layout.path, "rb") as f:
        for block in blocks:
            row0, col0, values = _blocks_pixels(layout, f, block)
            values = values[:max(0, layout.height - row0), :max(0, layout.width - col0)]
            h, w, nb = values.shape
            flat = values.reshape(h * w, nb)
            keep = np.ones(h * w, dtype=bool)
            if layout.has_alpha:
                nb -= 1
                keep, flat = flat[:, nb] != 0, flat[:, :nb]
            missing = (flat == layout.nodata) if layout.nodata is not None else \
                np.zeros_like(flat, dtype=bool)
            rr, cc = np.divmod(np.nonzero(keep)[0], w)
            xs.append(layout.origin_x + (col0 + cc + 0.5) * layout.scale_x)
            ys.append(layout.origin_y - (row0 + rr + 0.5) * layout.scale_y)
            kept, kept_missing = flat[keep], missing[keep]
            lists.append(pa.ListArray.from_arrays(
                pa.array(np.arange(0, (len(kept) + 1) * nb, nb, dtype=np.int32)),
                pa.array(kept.reshape(-1).astype(np.int32),
                         mask=kept_missing.reshape(-1))))
    n = sum(len(x) for x in xs)
    x = np.concatenate(xs) if xs else np.array([], dtype=float)
    y = np.concatenate(ys) if ys else np.array([], dtype=float)
    bands = pa.concat_arrays(lists) if lists else pa.array([], pa.list_(pa.int32()))
    vintage = pa.array([layout.vintage] * n, pa.int32())
    return pa.RecordBatch.from_arrays([pa.array(x), pa.array(y), vintage, bands],
                                      names=["x", "y", "vintage", "bands"])


class RasterRun(InputPartition):
    """A run of consecutive blocks of one file."""

    def __init__(self, layout: Layout, blocks: list[int]):
        super().__init__(None)
        self.layout = layout
        self.blocks = blocks


def plan_runs(layout: Layout, bytes_per_partition: int) -> list[RasterRun]:
    across, down = _block_grid(layout)
    runs, current, size = [], [], 0
    for block in range(across * down):
        current.append(block)
        size += layout.counts[block] * (layout.bands if layout.planar == 2 else 1)
        if size >= bytes_per_partition:
            runs.append(RasterRun(layout, current))
            current, size = [], 0
    if current:
        runs.append(RasterRun(layout, current))
    return runs


class GeoTiffReader(DataSourceReader):
    def __init__(self, options: dict):
        self.path = options["path"]
        self.pattern = options.get("vintagePattern", r"(\d{4})")
        self.bytes_per_partition = int(options.get("bytesPerPartition", 32 * 1024 * 1024))

    def partitions(self):
        files = sorted(glob.glob(os.path.join(self.path, "**", "*.tif"), recursive=True)
                       if os.path.isdir(self.path) else glob.glob(self.path))
        runs = []
        for path in files:
            runs.extend(plan_runs(read_layout(path, self.pattern), self.bytes_per_partition))
        return runs

    def read(self, partition: RasterRun):
        yield decode_blocks(partition.layout, partition.blocks)


class GeoTiffSource(DataSource):
    @classmethod
    def name(cls):
        return "geotiff"

    def schema(self):
        return SCHEMA

    def reader(self, schema):
        return GeoTiffReader(self.options)


def register(spark) -> None:
    spark.dataSource.register(GeoTiffSource)


def read_rasters(spark, path: str, vintage_pattern: str = r"(\d{4})",
                 bytes_per_partition: int = 32 * 1024 * 1024):
    """The pixel table of every GeoTIFF below ``path`` (see the module notes)."""
    register(spark)
    return (spark.read.format("geotiff").option("vintagePattern", vintage_pattern)
            .option("bytesPerPartition", str(bytes_per_partition)).load(path))
