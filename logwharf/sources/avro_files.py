"""The Avro container file format for stores, and a reader for file header metadata."""

from __future__ import annotations

import json
import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, StructType

from logwharf.formats.avro_reader import decode_batch
from logwharf.formats.avro_scanner import TRUNCATED_RECORD_ERROR
from logwharf.formats.avro_schema import parse_schema
from logwharf.functions.paths import parent_folder
from logwharf.functions.sql import identifier, named_struct
from logwharf.metering import Meter
from logwharf.session import session_setting
from logwharf.sources.file_formats import FileCounts, FileFormat
from logwharf.sources.store import Store

# Leading fields of the container file header, as defined in the Avro specification.
_HEADER = parse_schema("""{"type": "record", "name": "Header", "fields": [
    {"name": "magic", "type": {"type": "fixed", "name": "Magic", "size": 4}},
    {"name": "meta", "type": {"type": "map", "values": "bytes"}}]}""")
_MAGIC = b"Obj\x01"
_FIRST_READ_BYTES = 2**14
# Spark-to-Avro type name mapping, for the names that differ.
_AVRO_NAMES = {"integer": "int", "binary": "bytes"}


@dataclass(frozen=True)
class _AvroFileFormat(FileFormat):
    deflate_level: int = 6
    schema_text: str | None = None

    def for_schema(self, schema_text: str) -> FileFormat:
        return replace(
            self,
            schema_text=None if parse_schema(schema_text).is_recursive else schema_text,
        )

    def write(
        self,
        df: DataFrame,
        path: str,
        files: FileCounts = None,
        meter: Meter | None = None,
    ) -> None:
        with session_setting(
            df.sparkSession, "spark.sql.avro.deflate.level", self.deflate_level
        ):
            super().write(df, path, files, meter)

    def record_types(
        self, spark: SparkSession, paths: Sequence[str]
    ) -> list[StructType]:
        return [spark.read.format(self.source).load(path).schema for path in paths]

    def _write_options(self, df: DataFrame) -> Mapping[str, str]:
        if self.schema_text is None:
            return self.options
        schema = json.loads(self.schema_text)
        schema["fields"] += map(_to_optional_avro_field, self._added_fields(df))
        return {**self.options, "avroSchema": json.dumps(schema)}

    def _record(self, df: DataFrame) -> str:
        if self.schema_text is None:
            return "record"
        fields = [*parse_schema(self.schema_text).spark_type, *self._added_fields(df)]
        record_expr = named_struct(
            {field.name: f"record.{identifier(field.name)}" for field in fields}
        )
        return f"CAST({record_expr} AS {StructType(fields).simpleString()})"

    def _added_fields(self, df: DataFrame) -> list[StructField]:
        registered_names = parse_schema(self.schema_text).spark_type.names
        return [
            field
            for field in df.schema["record"].dataType
            if field.name not in registered_names
        ]


def _to_optional_avro_field(field: StructField) -> dict:
    return {
        "name": field.name,
        "type": ["null", _to_avro_type(field.name, field.dataType)],
        "default": None,
    }


def _to_avro_type(name: str, data_type: DataType) -> str | dict:
    if isinstance(data_type, StructType):
        return {
            "type": "record",
            "name": f"logwharf.{name}",
            "fields": list(map(_to_optional_avro_field, data_type)),
        }
    return _AVRO_NAMES.get(data_type.typeName(), data_type.typeName())


def avro_format(codec: str = "deflate", deflate_level: int = 6) -> FileFormat:
    """Return the Avro container file format. Records with a registered schema use it as the writer schema.

    Fields added by the jobs are appended as optional fields, so any reader with the registered schema can read
    the files. If the schema is unregistered or recursive, the writer schema is derived from the Spark type.
    """
    # Spark ships this data source, but registers its short name only with the optional Avro package.
    source = "org.apache.spark.sql.avro.AvroFileFormat"
    return _AvroFileFormat(
        source, "avro", {"compression": codec}, deflate_level=deflate_level
    )


def read_container_headers(store: Store) -> DataFrame:
    """Return ``file_path``, ``folder``, ``schema_text`` and ``codec`` for every Avro file in a store.

    Tasks read only the beginning of each file, using PyArrow's client for the store's file system.
    """
    root_uri = quote(re.sub("^s3[an]:", "s3:", store.root), safe=":/@")

    def read_headers(paths: pa.Array) -> pa.Array:
        fs, root_path = FileSystem.from_uri(root_uri)
        headers = [_metadata(fs, f"{root_path}/{path}") for path in paths.to_pylist()]
        return pa.array(headers, pa.map_(pa.string(), pa.binary()))

    files = store.listing().filter("endswith(file_path, 'avro')")
    return files.withColumn(
        "meta", F.arrow_udf(read_headers, "map<string, binary>")("file_path")
    ).selectExpr(
        "file_path",
        f"{parent_folder('file_path')} AS folder",
        "string(meta['avro.schema']) AS schema_text",
        "coalesce(string(meta['avro.codec']), 'null') AS codec",
    )


def _metadata(fs: FileSystem, path: str) -> list[tuple[str, bytes]] | None:
    """Read a container file's header metadata, or return None if the header is missing or invalid."""
    with fs.open_input_stream(path, compression=None) as file:
        buffer = file.read(len(_MAGIC))
        while buffer.startswith(_MAGIC) and (
            chunk := file.read(max(len(buffer), _FIRST_READ_BYTES))
        ):
            buffer += chunk
            [header], [error] = (
                array.to_pylist()
                for array in decode_batch(pa.array([buffer]), _HEADER, _HEADER)
            )
            if error != TRUNCATED_RECORD_ERROR:
                return None if error else header["meta"]
    return None
