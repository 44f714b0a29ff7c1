"""Report writers, each with a matching reader for validating its output.

By default, a report is a directory of part files written in parallel; a single document is optional.
Existing output in either layout is replaced only after the new report is fully written.
"""
