"""Raw-table readers, stored copies, sinks and bracket documents."""
