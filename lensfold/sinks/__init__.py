"""Writers that place objects, documents, log rows and events."""
