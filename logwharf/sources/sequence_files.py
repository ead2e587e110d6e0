"""Store format for Hadoop sequence files, which have no Spark SQL data source."""

from __future__ import annotations

import uuid
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from logwharf.frames import aggregate, collect_bounded, create_local_df
from logwharf.functions.paths import (
    BUCKET_COLUMN,
    strip_internal_subfolders,
    parent_folder,
    strip_path_prefix,
)
from logwharf.functions.sql import literal
from logwharf.metering import Meter
from logwharf.sources.file_formats import (
    FileCounts,
    folder_to_partition_dir,
    record_as_text,
    with_file_number,
)
from logwharf.sources.filesystem import file_system

# Hadoop compression codec classes for sequence files.
_HADOOP_CODECS = {
    "deflate": "org.apache.hadoop.io.compress.DefaultCodec",
    "snappy": "org.apache.hadoop.io.compress.SnappyCodec",
}


@dataclass(frozen=True)
class SequenceFiles:
    """Hadoop sequence files with ``event_ms`` as the long key and the record text plus a delimiter as the value.

    Key-value pairs stay in the JVM. PySpark's sequence file API pickles every pair and would write small
    keys as 32-bit integers.
    """

    delimiter: str = ""
    codec: str = "none"
    file_bytes: int = 256 * 2**20
    ending: str = "seq"
    keeps_fields: bool = False

    def for_schema(self, schema_text: str) -> SequenceFiles:
        return self

    def write(
        self,
        df: DataFrame,
        path: str,
        files: FileCounts = None,
        meter: Meter | None = None,
    ) -> None:
        """Write one file per task, then move each file to its partition directory based on its task number."""
        value_expr = f"concat({record_as_text(df)}, {literal(self.delimiter)}) AS value"
        folder_expr = (
            f"folder || '/{BUCKET_COLUMN}=' || file_bucket"
            if "file_bucket" in df.columns
            else "folder"
        )
        meter_columns = meter.columns if meter else ()
        pairs = df.selectExpr(
            f"{folder_expr} AS folder", "event_ms", value_expr, *meter_columns
        ).persist()
        try:
            files = self._files_by_size(pairs) if files is None else files
            task_folders = [
                folder for folder, count in files.items() for _ in range(count)
            ]
            if task_folders:
                hash_expr = "xxhash64(spark_partition_id(), event_ms, value) AS spread"
                numbered_df = with_file_number(pairs.selectExpr("*", hash_expr), files)
                output_df = numbered_df.repartitionById(
                    len(task_folders), "file_number"
                )
                self._save(
                    (
                        meter.watching(output_df, "folder") if meter else output_df
                    ).select("event_ms", "value"),
                    path,
                )
        finally:
            pairs.unpersist()
        fs = file_system(df.sparkSession, path)

        def move_to_partition_dir(name: str) -> None:
            folder, *bucket = task_folders[int(name.rpartition("-")[2])].partition(
                f"/{BUCKET_COLUMN}="
            )
            directory = "".join([folder_to_partition_dir(folder), *bucket])
            fs.rename(
                f"{path}/{name}",
                f"{path}/{directory}/{name}-{uuid.uuid4().hex}.{self.ending}",
            )

        fs.for_each(
            move_to_partition_dir,
            [name for name in fs.names(path) if name.startswith("part-")],
        )

    def _files_by_size(self, pairs: DataFrame) -> dict[str, int]:
        sizes = collect_bounded(
            aggregate(pairs, ["folder"], size="sum(octet_length(value))"), "folders"
        )
        return {folder: size // self.file_bytes + 1 for folder, size in sizes}

    def _save(self, pairs: DataFrame, path: str) -> None:
        spark = pairs.sparkSession
        jvm = spark.sparkContext._jvm
        hadoop = jvm.org.apache.hadoop
        python_api = jvm.org.apache.spark.api.python
        settings = dict(file_system(spark, path).write_options)
        if self.codec != "none":
            prefix = "mapreduce.output.fileoutputformat.compress"
            settings |= {
                prefix: "true",
                f"{prefix}.type": "BLOCK",
                f"{prefix}.codec": _HADOOP_CODECS[self.codec],
            }
        converter = python_api.JavaToWritableConverter()
        tuples = getattr(pairs._jdf, "as")(self._pair_encoder(spark)).rdd()
        writables = python_api.PythonHadoopUtil.convertRDD(
            tuples, converter, converter
        ).toJavaRDD()
        jvm.org.apache.spark.api.java.JavaPairRDD.fromJavaRDD(
            writables
        ).saveAsNewAPIHadoopFile(
            path,
            hadoop.io.LongWritable._java_lang_class,
            hadoop.io.Text._java_lang_class,
            hadoop.mapreduce.lib.output.SequenceFileOutputFormat._java_lang_class,
            self._configuration(spark, settings),
        )

    def read(
        self,
        spark: SparkSession,
        root: str,
        paths: Sequence[str],
        record_type: str | StructType,
    ) -> DataFrame:
        """Like ``FileFormat.read``, but every record is a struct of ``event_ms`` and ``record_text``."""
        if not paths:
            schema = "folder string, file_name string, record struct<event_ms: bigint, record_text: string>"
            return create_local_df(spark, [], schema)
        context = spark.sparkContext._jsc
        jvm = spark.sparkContext._jvm
        hadoop = jvm.org.apache.hadoop
        python_api = jvm.org.apache.spark.api.python
        settings = {"mapreduce.input.fileinputformat.input.dir.recursive": "true"}
        job = hadoop.mapreduce.Job.getInstance(self._configuration(spark, settings))
        input_format = hadoop.mapreduce.lib.input.SequenceFileInputFormat
        for path in paths:
            # Hadoop skips a hidden folder even when it is an explicit input path, so glob its contents instead.
            is_hidden = path.rpartition("/")[2].startswith((".", "_"))
            input_format.addInputPath(
                job, hadoop.fs.Path(f"{path}/*" if is_hidden else path)
            )
        configuration = job.getConfiguration()
        classes = (
            cls._java_lang_class
            for cls in (input_format, hadoop.io.LongWritable, hadoop.io.Text)
        )
        writables = context.newAPIHadoopRDD(configuration, *classes)
        broadcast_conf = context.broadcast(
            jvm.org.apache.spark.util.SerializableConfiguration(configuration)
        )
        converter = python_api.WritableToJavaConverter(broadcast_conf)
        tuples = python_api.PythonHadoopUtil.convertRDD(
            writables.rdd(), converter, converter
        )
        pairs = DataFrame(
            spark._jsparkSession.createDataset(
                tuples, self._pair_encoder(spark)
            ).toDF(),
            spark,
        )
        path = f"substring(input_file_name(), {len(root) + 2}) AS path"
        records_df = pairs.toDF("event_ms", "record_text").selectExpr(
            path, "struct(*) AS record"
        )
        folder = strip_internal_subfolders(parent_folder("path"))
        file_name = strip_path_prefix("path", f"octet_length({folder})")
        return records_df.selectExpr(
            f"{folder} AS folder", f"{file_name} AS file_name", "record"
        )

    def record_types(
        self, spark: SparkSession, paths: Sequence[str]
    ) -> list[StructType]:
        return [StructType.fromDDL("event_ms bigint, record_text string")]

    @staticmethod
    def _pair_encoder(spark: SparkSession):
        encoders = spark.sparkContext._jvm.org.apache.spark.sql.Encoders
        return encoders.tuple(encoders.LONG(), encoders.STRING())

    @staticmethod
    def _configuration(spark: SparkSession, settings: Mapping[str, str]):
        context = spark.sparkContext
        configuration = context._jvm.org.apache.hadoop.conf.Configuration(
            context._jsc.hadoopConfiguration()
        )
        for key, value in settings.items():
            configuration.set(key, value)
        return configuration
