"""Upload ingest: judge raw JSON files, land the records of new bodies, quarantine the rest.

Layout under the ingest root (a folder on shared storage):

* ``ledger/run=<id>``: one row per file judged in run ``<id>``, written last;
  a run counts as done once its ledger part exists.
* ``landed/kind=<kind>/run=<id>``: records of loaded files with file name and position.
* ``quarantine/run=<id>``: invalid files with their reason and body.

A run id is derived from its input, so a run stopped half way and started
again rewrites its own folders instead of landing records twice. Files already
in the ledger are skipped, and a body already loaded for the same kind is not
loaded again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from roomledger.config import checkpoint_root, run_folder
from roomledger.sources.json_uploads import explode_records, few_bodies_at_once, inspect_files, records_of_kind
from roomledger.sources.tables import read_table

LEDGER_COLUMNS = ["file_name", "batch_id", "kind", "arrived_at", "digest", "valid", "reason",
                  "records", "loaded"]


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


LEDGER_SCHEMA = (
    "file_name string, batch_id long, kind string, arrived_at timestamp, digest string, "
    "valid boolean, reason string, records long, loaded boolean, run string"
)


def read_ledger(spark: SparkSession, root: str) -> DataFrame | None:
    """Ledger of all runs, if any began; a run stopped before its first row has none in it."""
    path = f"{root}/ledger"
    return spark.read.schema(LEDGER_SCHEMA).parquet(path) if _exists(spark, path) else None


def judge_files(files: DataFrame) -> DataFrame:
    """Every file with ``valid``, ``reason`` and ``records``, without landing anything."""
    return inspect_files(files).drop("recs")


def listed(ledger: DataFrame, files: DataFrame, *key: str) -> DataFrame:
    """The ``key`` of those ledger rows that share it with one of ``files``.

    The ledger grows with every run while a run's files stay few, so joins get only this part of it.
    """
    return ledger.select(*key).join(files.select(*key), list(key), "left_semi")


def choose_loaded(judged: DataFrame, already_loaded: DataFrame | None) -> DataFrame:
    """Mark ``loaded``: valid files whose body is new for their kind.

    Among valid files with one body and kind, the earliest ``arrived_at`` (then
    the smaller file name) loads; bodies listed in ``already_loaded``
    ``(kind, digest)`` do not load again.
    """
    w = Window.partitionBy("kind", "digest").orderBy("arrived_at", "file_name")
    first = F.row_number().over(w) == 1
    marked = judged.withColumn("loaded", F.col("valid") & first)
    if already_loaded is not None:
        seen = listed(already_loaded, judged, "kind", "digest").distinct().withColumn("_seen", F.lit(True))
        marked = marked.join(seen, ["kind", "digest"], "left").withColumn(
            "loaded", F.col("loaded") & F.col("_seen").isNull()
        ).drop("_seen")
    return marked


def ingest_files(spark: SparkSession, files: DataFrame, root: str, run_id: str) -> DataFrame:
    """Judge and land one run of upload files; returns this run's ledger rows.

    ``files`` has ``file_name, batch_id, kind, arrived_at, body``. Parsing
    happens once: the judged files and their records are written to a staging
    folder and every later step reads that.
    """
    ledger = read_ledger(spark, root)
    if ledger is not None:
        # A run started again after a stop ignores what it wrote itself the first time.
        ledger = ledger.filter(F.col("run").cast("string") != F.lit(run_id))
        files = files.join(listed(ledger, files, "file_name"), "file_name", "left_anti")
        already = ledger.filter(F.col("loaded"))
    else:
        already = None

    staging = f"{root}/staging/run={run_id}"
    with few_bodies_at_once(spark):
        inspect_files(files).write.mode("overwrite").parquet(staging)
    staged = spark.read.parquet(staging)

    judged = choose_loaded(staged.drop("recs"), already)
    judged.write.mode("overwrite").parquet(f"{root}/_judged/run={run_id}")
    judged = spark.read.parquet(f"{root}/_judged/run={run_id}")

    loaded_names = judged.filter(F.col("loaded")).select("file_name")
    records = explode_records(staged.join(loaded_names, "file_name", "left_semi"))
    for kind in ("rooms", "students"):
        records_of_kind(records, kind).write.mode("overwrite").parquet(
            f"{root}/landed/kind={kind}/run={run_id}"
        )

    bad = files.join(judged.filter(~F.col("valid")).select("file_name", "reason"), "file_name")
    bad.select("file_name", "batch_id", "kind", "arrived_at", "reason", "body").write.mode(
        "overwrite"
    ).parquet(f"{root}/quarantine/run={run_id}")

    judged.select(*LEDGER_COLUMNS).write.mode("overwrite").parquet(f"{root}/ledger/run={run_id}")
    return spark.read.parquet(f"{root}/ledger/run={run_id}")


def input_run_id(files: DataFrame) -> str:
    """A run id that is the same whenever the same set of files is ingested."""
    row = files.agg(
        F.count(F.lit(1)).alias("n"),
        F.bit_xor(F.xxhash64("file_name")).alias("h"),
        F.max("arrived_at").alias("t"),
    ).first()
    return f"{row['n']}-{row['h'] & 0xFFFFFFFFFFFF:x}"


def ingest_result(spark: SparkSession, root: str) -> DataFrame:
    """All ledger rows: one per file ever judged under ``root``."""
    return read_ledger(spark, root).select(
        "file_name", "batch_id", "kind", "valid", "records", "loaded"
    )


def landed_records(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """Records landed for ``kind``, only from runs whose ledger part is written."""
    runs = read_ledger(spark, root).select(F.col("run").cast("string").alias("run")).distinct()
    landed = spark.read.parquet(f"{root}/landed/kind={kind}")
    return landed.withColumn("run", F.col("run").cast("string")).join(runs, "run", "left_semi")


# Jobs over the upload_files table.


def json_malformed(spark: SparkSession, base: str) -> DataFrame:
    """One validity row per raw upload file with the reason it is not a JSON array of objects."""
    judged = judge_files(read_table(spark, base, "upload_files"))
    return judged.select("file_name", "valid", "reason")


def json_scan(spark: SparkSession, base: str, kind: str = "students") -> DataFrame:
    """Records of every valid upload file of ``kind``, with file name and position."""
    files = read_table(spark, base, "upload_files").filter(F.col("kind") == kind)
    return records_of_kind(explode_records(inspect_files(files)), kind)


def upload_ingest(spark: SparkSession, base: str, root: str | None = None) -> DataFrame:
    """Ingest all upload files once: validity, record counts and which files loaded."""
    root = root or run_folder(spark, "upload_ingest")
    files = read_table(spark, base, "upload_files")
    ingest_files(spark, files, root, input_run_id(files))
    return ingest_result(spark, root)


def reconcile_batches(ledger: DataFrame, rooms: DataFrame, students: DataFrame) -> DataFrame:
    """Per batch: which kinds loaded, student records, and those pointing at no batch room.

    ``rooms`` and ``students`` are records with ``file_name``; only those of loaded files take part.
    Ids are compared by their digits, so ids beyond 64 bits match too.
    """
    files = ledger.select("file_name", "batch_id", "kind", "loaded")
    kinds = files.groupBy("batch_id").agg(
        F.max(F.when(F.col("kind") == "rooms", F.col("loaded"))).alias("rooms_loaded"),
        F.max(F.when(F.col("kind") == "students", F.col("loaded"))).alias("students_loaded"),
    )
    batch_of = files.filter("loaded").select("file_name", "batch_id")
    room_ids = (
        rooms.join(batch_of, "file_name")
        .filter(F.col("id_digits").isNotNull())
        .select("batch_id", F.col("id_digits").alias("room_digits"))
        .distinct()
        .withColumn("_known", F.lit(True))
    )
    s = students.join(batch_of, "file_name")
    s = s.join(room_ids, ["batch_id", "room_digits"], "left")
    dangling = F.col("has_room") & F.col("_known").isNull()
    per_batch = s.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("students"), F.count(F.when(dangling, 1)).alias("dangling")
    )
    out = kinds.join(per_batch, "batch_id", "left")
    return out.select(
        "batch_id",
        F.coalesce("rooms_loaded", F.lit(False)).alias("rooms_loaded"),
        F.coalesce("students_loaded", F.lit(False)).alias("students_loaded"),
        F.coalesce("students", F.lit(0)).cast("bigint").alias("students"),
        F.coalesce("dangling", F.lit(0)).cast("bigint").alias("dangling"),
    )


def ingest_stream(stream: DataFrame, root: str) -> None:
    """Ingest every upload file available now from ``stream``, then stop; rerun to continue.

    ``stream`` is a streaming DataFrame of upload files in ``arrived_at``
    order. Each micro-batch is one ingest run whose id is the batch id, so a
    batch replayed after a failure rewrites its own output, and files judged
    in earlier batches are skipped. ``<root>/_checkpoint`` holds the progress.
    """

    def each_batch(batch: DataFrame, batch_id: int) -> None:
        ingest_files(batch.sparkSession, batch, root, f"b{batch_id}")

    query = (
        stream.writeStream.foreachBatch(each_batch)
        .option("checkpointLocation", f"{root}/_checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()


UPLOAD_FILES_SCHEMA = "file_name string, batch_id bigint, kind string, arrived_at timestamp, body string"


def read_upload_files(spark: SparkSession, landing: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream of upload-file rows from Parquet files under ``landing`` in arrival order."""
    reader = spark.readStream.schema(UPLOAD_FILES_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(landing)


def upload_batch_reconcile(spark: SparkSession, base: str) -> DataFrame:
    """Per upload batch: do the loaded students only point at rooms of the loaded rooms file?"""
    checkpoint_root(spark)
    with few_bodies_at_once(spark):
        inspected = inspect_files(read_table(spark, base, "upload_files")).checkpoint()
    judged = choose_loaded(inspected.drop("recs"), None)
    loaded = judged.filter("loaded").select("file_name")
    records = explode_records(inspected.join(loaded, "file_name", "left_semi"))
    rooms = records.filter(F.col("kind") == "rooms")
    students = records.filter(F.col("kind") == "students")
    return reconcile_batches(judged, rooms, students)
