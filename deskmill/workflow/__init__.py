"""Reports and bulk updates for workflow engine records."""
