"""Sources: warehouse tables in a folder, and landing folders of delivered files."""
