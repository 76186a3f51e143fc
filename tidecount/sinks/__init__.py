"""Sinks: text, CSV and console output; Avro with codecs; time-bucketed archives with size-bounded parts."""
