"""Readers and writers: raw invoice lines, landed CSV and XLSX files, stage
tables, JDBC databases and BI export folders."""
