"""Plan, run, verify and monitor table migrations from colocated storage to dedicated hash-sharded storage."""

__version__ = "0.1.0"
