"""Request and client analytics from the web server's access log."""
