"""Readers and writers: raw feeds, bronze landing, layered table storage, date layout."""
