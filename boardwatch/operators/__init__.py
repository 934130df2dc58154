"""Generic DataFrame operators for any keyed table, independent of the job board domain."""
