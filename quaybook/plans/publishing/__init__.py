"""Jobs that publish reports for downstream consumers. Each can be safely interrupted at any point and rerun."""
