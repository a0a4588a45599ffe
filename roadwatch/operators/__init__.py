"""DataFrame -> DataFrame operators over position reports."""
