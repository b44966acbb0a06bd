"""Revenue and unit reports over the whole sales history."""
