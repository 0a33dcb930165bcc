"""DataFrame-to-DataFrame operators over images, detections and labels."""
