"""Raw table definitions and their declared schemas. Each table is stored as ``<input_dir>/<name>.parquet``."""

from dataclasses import dataclass
from datetime import date
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from plantlake.config import get_broadcast_bytes
from plantlake.sources.dated import EVENT_DATE, list_date_partitions
from plantlake.sources.files import HadoopFileSystem

# Conservative estimate of the ratio of in-memory size to Parquet size.
_COMPRESSION_RATIO = 20


class SchemaMismatch(ValueError):
    """Raised when a raw table does not match its declared schema."""


@dataclass(frozen=True)
class RawTable:
    """A raw table stored as a single Parquet file or a directory. Log tables may be partitioned by event date."""

    name: str
    schema: str

    def path(self, input_dir: str) -> str:
        """Return the table's path under ``input_dir``."""
        return f"{input_dir}/{self.name}.parquet"

    def read(self, spark: SparkSession, input_dir: str) -> DataFrame:
        """Read the full table with the declared schema."""
        return (
            spark.read.schema(self.schema)
            .parquet(self.path(input_dir))
            .drop(EVENT_DATE)
        )

    def read_around(
        self, spark: SparkSession, input_dir: str, start: date, end: date
    ) -> DataFrame:
        """Read the date partitions covering an event-time range, or the full table if it is unpartitioned."""
        path = self.path(input_dir)
        partition_paths = list_date_partitions(
            HadoopFileSystem(spark, path), path, start, end
        )
        return spark.read.schema(self.schema).parquet(
            *[path] if partition_paths is None else partition_paths
        )

    def read_if_present(self, spark: SparkSession, input_dir: str) -> DataFrame:
        """Read the full table, or return an empty DataFrame if it does not exist."""
        path = self.path(input_dir)
        return (
            spark.read.schema(self.schema)
            .parquet(*filter(HadoopFileSystem(spark, path).exists, [path]))
            .drop(EVENT_DATE)
        )

    def read_stream(
        self, spark: SparkSession, input_dir: str, max_files: int | None = None
    ) -> DataFrame:
        """Read the table as a file stream, with at most ``max_files`` new files per micro-batch."""
        reader = spark.readStream.schema(self.schema)
        if max_files:
            reader = reader.option("maxFilesPerTrigger", max_files)
        # Use a glob because it can match a single file, whereas a plain path must be a directory.
        return reader.parquet(f"{input_dir}/{{{self.name}}}.parquet").drop(EVENT_DATE)

    def require_declared_schema(self, spark: SparkSession, input_dir: str) -> None:
        """Raise on missing or extra columns and type mismatches. A plain read would fill missing columns with nulls."""
        actual = set(
            spark.read.option("mergeSchema", True)
            .parquet(self.path(input_dir))
            .drop(EVENT_DATE)
            .dtypes
        )
        expected = set(self.read(spark, input_dir).dtypes)
        if actual != expected:
            raise SchemaMismatch(
                f"{self.name} lacks {sorted(expected - actual)} and has undeclared {sorted(actual - expected)}"
            )


def is_within_broadcast_limit(df: DataFrame) -> bool:
    """Return whether the estimated in-memory size of all input files of ``df`` is within the broadcast limit."""
    spark = df.sparkSession
    input_bytes = sum(
        HadoopFileSystem(spark, path).size(path)
        for path in map(unquote, df.inputFiles())
    )
    return input_bytes * _COMPRESSION_RATIO <= get_broadcast_bytes(spark)


class ReferenceTable(RawTable):
    """A lookup table that does not grow with data volume and is joined to large tables on low-cardinality keys."""

    def read(self, spark: SparkSession, input_dir: str) -> DataFrame:
        """Read the full table, with a broadcast hint if it is small enough. ``join_catalog`` handles large tables."""
        df = super().read(spark, input_dir)
        return broadcast(df) if is_within_broadcast_limit(df) else df


SWIPES = RawTable(
    "badge_access_event",
    """swipe_timestamp timestamp_ntz, card_number string, door_name string, employee_id string,
    loaded_at timestamp_ntz""",
)
DOOR_LOCATIONS = ReferenceTable(
    "door_location_reference",
    "door_name_pattern string, latitude double, longitude double, access_point_type string",
)
EVENT_LOG = RawTable(
    "manufacturing_event_log",
    """batch_id string, event_time timestamp_ntz, event_description string, action_path string,
    equipment_unit string, loaded_at timestamp_ntz""",
)
# Optional tables that not every plant has: events after the first filter press, and trial recipe events.
DOWNSTREAM_LOG = RawTable("downstream_event_log", EVENT_LOG.schema)
TRIAL_LOG = RawTable("recipe_trial_log", EVENT_LOG.schema)
DELAY_FEED = RawTable(
    "delay_feed",
    "message_id bigint, source_system string, received_at timestamp_ntz, payload string",
)
EMPLOYEES = RawTable(
    "employee_profile",
    """employee_id string, site_code string, job_title string,
    custom_attributes array<struct<attribute_number: int, attribute_value: string>>""",
)
TRAINING_ASSIGNMENTS = RawTable(
    "employee_training_assignment",
    """employee_id string, training_item_type string, training_item_id string, revision_date date,
    assigned_by_type string, assigned_by_user string, assigned_at date, due_at date,
    completion_status_id string, completed_at date, updated_at timestamp_ntz, assignment_type string""",
)
CERTIFICATION_ASSIGNMENTS = RawTable(
    "employee_certification_assignment",
    """employee_id string, certification_id string, training_item_type string, training_item_id string,
    revision_date date, assigned_by_type string, assigned_by_user string, renewal_interval string,
    assigned_at date, due_at date, completion_status_id string, completed_at date,
    updated_at timestamp_ntz, assignment_type string, root_certification_id string, active_flag string""",
)
COMPLIANCE_EVENTS = RawTable(
    "learning_compliance_events",
    """employee_id string, training_item_type string, training_item_id string, revision_date date,
    assignment_type string, assigned_at date, completed_at date, completion_status_id string, due_at date""",
)
TRAINING_ITEMS = ReferenceTable(
    "training_item_catalog",
    """training_item_type string, training_item_id string, revision_date date, revision_number string,
    training_title_key string""",
)
CERTIFICATIONS = ReferenceTable(
    "certification_catalog",
    """certification_id string, certification_title_key string, certification_description_key string,
    training_map array<struct<training_item_type: string, training_item_id: string, revision_date: date,
    renewal_interval: string>>""",
)
LABELS = ReferenceTable(
    "reference_label_lookup", "label_id string, locale string, label_value string"
)
HR_RECORDS = RawTable(
    "hris_worker_profile",
    """employee_network_id string, employee_name string, manager_name string, work_email string,
    manager_email string, active_employee_flag string, updated_at timestamp_ntz, loaded_at timestamp_ntz""",
)

WORKFORCE_TABLES = (
    EMPLOYEES,
    TRAINING_ASSIGNMENTS,
    CERTIFICATION_ASSIGNMENTS,
    COMPLIANCE_EVENTS,
    TRAINING_ITEMS,
    CERTIFICATIONS,
    LABELS,
    HR_RECORDS,
)
ALL_TABLES = (
    SWIPES,
    DOOR_LOCATIONS,
    EVENT_LOG,
    DOWNSTREAM_LOG,
    TRIAL_LOG,
    DELAY_FEED,
    *WORKFORCE_TABLES,
)
