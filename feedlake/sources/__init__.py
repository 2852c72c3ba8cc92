"""Readers of landed deliveries: text lines, binary files, workbooks and archives."""
