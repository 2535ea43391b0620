"""Writers: zone datasets, catalog registration, schema evolution, upserts."""

from sensorlake.sinks.files import append_evolving, write_dataset

__all__ = ["append_evolving", "write_dataset"]
