"""Readers and writers: text, compressed text, archives, SequenceFiles and table exports."""
