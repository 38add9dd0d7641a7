"""Generic operators over any DataFrame: ids, ordering, schema conformance, checks, profiles."""
