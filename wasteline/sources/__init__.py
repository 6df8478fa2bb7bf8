"""Readers and writers: landing tables, workbook decoding and published outputs."""
