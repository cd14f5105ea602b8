"""Readers and writers: declared-schema table loads, the model store and report sinks."""
