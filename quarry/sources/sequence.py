"""Hadoop SequenceFiles of ``LongWritable`` keys and ``Text`` values.

Spark has no DataFrame reader or writer for SequenceFiles, so both directions
go through Hadoop's file formats.  Writing stays in the JVM: the DataFrame is
viewed as a typed ``(Long, String)`` Dataset and converted with Spark's
Java-to-Writable converter, so every key is a ``LongWritable`` whatever its
size (the Python pickling path would turn small keys into ``IntWritable`` and
break the file's single key class).  Reading is the mirror image: Hadoop's
reader yields Writables, Spark's Writable-to-Java converter turns them into
``(Long, String)`` pairs and a typed Dataset makes the table, so records never
pass through Python workers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

LONG_WRITABLE = "org.apache.hadoop.io.LongWritable"
TEXT = "org.apache.hadoop.io.Text"
OUTPUT_FORMAT = "org.apache.hadoop.mapreduce.lib.output.SequenceFileOutputFormat"

SCHEMA = "key bigint, value string"


def _class(spark: SparkSession, name: str):
    jvm = spark.sparkContext._jvm
    return jvm.java.lang.Class.forName(name, True, jvm.Thread.currentThread().getContextClassLoader())


def _long_text_encoder(spark: SparkSession):
    encoders = spark.sparkContext._jvm.org.apache.spark.sql.Encoders
    return encoders.tuple(encoders.LONG(), encoders.STRING())


def write_sequence_file(df: DataFrame, folder: str, key: str = "key", value: str = "value") -> None:
    """Write ``(key, value)`` rows as a SequenceFile folder (one file per partition).

    ``folder`` must not exist yet.
    """
    spark = df.sparkSession
    jvm = spark.sparkContext._jvm
    pairs = df.selectExpr(f"CAST(`{key}` AS BIGINT)", f"CAST(`{value}` AS STRING)")
    typed = getattr(pairs._jdf, "as")(_long_text_encoder(spark))
    converter = jvm.org.apache.spark.api.python.JavaToWritableConverter()
    writables = jvm.org.apache.spark.api.python.PythonHadoopUtil.convertRDD(typed.rdd(), converter, converter)
    jvm.org.apache.spark.api.java.JavaPairRDD.fromJavaRDD(writables.toJavaRDD()).saveAsNewAPIHadoopFile(
        folder, _class(spark, LONG_WRITABLE), _class(spark, TEXT), _class(spark, OUTPUT_FORMAT)
    )


def read_sequence_file(spark: SparkSession, folder: str) -> DataFrame:
    """Read a SequenceFile folder of long keys and text values as ``(key, value)``."""
    jvm = spark.sparkContext._jvm
    jsc = spark.sparkContext._jsc
    writables = jsc.sequenceFile(folder, _class(spark, LONG_WRITABLE), _class(spark, TEXT))
    conf = jsc.broadcast(jvm.org.apache.spark.util.SerializableConfiguration(jsc.hadoopConfiguration()))
    converter = jvm.org.apache.spark.api.python.WritableToJavaConverter(conf)
    pairs = jvm.org.apache.spark.api.python.PythonHadoopUtil.convertRDD(writables.rdd(), converter, converter)
    typed = spark._jsparkSession.createDataset(pairs, _long_text_encoder(spark))
    return DataFrame(typed.toDF(), spark).toDF("key", "value")
