"""Incremental jobs that keep keyed result tables current as export files arrive."""
