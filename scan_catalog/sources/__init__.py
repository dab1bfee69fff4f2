"""Reading and writing: declared tables, file-tree listings, versioned tables and file trees."""
