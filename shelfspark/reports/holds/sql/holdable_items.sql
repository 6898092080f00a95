SELECT item, bid, status, media, branch, owningbranch FROM {{holdable_copies}}
